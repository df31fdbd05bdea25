import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from kestrel.session import build_session

    extra = {"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"}
    spark = build_session("kestrel-tests", master="local[*]", extra=extra)
    if not spark.conf.get("spark.checkpoint.dir", None):
        # Tests only: a local folder stands in for the cluster's shared checkpoint folder.
        spark.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()
