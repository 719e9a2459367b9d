"""Where the tables to test on lie."""

import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    return os.path.join(DATA_ROOT, f"sf{sf}")
