"""Production settings shared by the jobs and the pipeline."""

import os

# Assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.3
VOCABULARY_FILE = "byte_bpe_50k.json"


def default_tokenizer_file() -> str:
    """Return the vocabulary path in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
