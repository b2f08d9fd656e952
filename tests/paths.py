"""Where the test tables are."""

import os


def data_dir(sf: str) -> str:
    """Folder of the Parquet tables at scale ``sf`` (for example ``sf0.01``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)
