"""Where the test tables lie."""

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)
