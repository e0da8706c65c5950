from cabinwise.cli import main
from cabinwise.llm import jobs

main(modules=[jobs])
