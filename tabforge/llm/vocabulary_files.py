"""Load tokenizer files. They are read on the driver, and their contents are serialized with the tasks."""

import os
from pathlib import Path


def read_vocabulary(path: str) -> str:
    """Read a tokenizer file. Relative paths are resolved against ``TOKENIZER_DIR``, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")
