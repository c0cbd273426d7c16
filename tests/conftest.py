import os
import tempfile

import pytest

from quadrant.session import build_session


@pytest.fixture(scope="session")
def spark():
    # the checkpoint folder comes from the session's settings; build_session
    # creates one only when none is configured
    return build_session("local[*]", "quadrant-tests", 8)


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="quadrant-run-")
