from cabinwise.cli import main

main()
