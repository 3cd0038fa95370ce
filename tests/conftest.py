import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from triagelake.session import configure


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("triagelake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.conf.set("spark.checkpoint.dir", path)
    configure(session)
    yield session


@pytest.fixture(scope="session")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def attrs(client_id="tn-a", event_id="e-1", event_type="limit.changed", **extra):
    """Message attributes as the queue delivers them (String values unless given)."""
    out = {}
    for key, value in (("client_id", client_id), ("event_id", event_id), ("event_type", event_type)):
        if value is not None:
            out[key] = ("String", value, None, None, None)
    out.update(extra)
    return out
