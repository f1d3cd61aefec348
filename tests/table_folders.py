"""Where the test tables lie."""

import os


def data_dir(name: str) -> str:
    """A table folder below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
