import tempfile

import pytest

from corpus_themes.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", shuffle_partitions=8,
        **{"spark.checkpoint.dir": tempfile.mkdtemp(prefix="ct-test-ckpt-"),
           "corpus_themes.output.dir": tempfile.mkdtemp(prefix="ct-test-out-"),
           "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
