"""Where the tests find landed tables."""

import os


def data_dir(name: str) -> str:
    """A folder of landed tables under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
