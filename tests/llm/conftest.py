import pytest

from tests.support import settings
from waybill.llm.distributed.joins import BROADCAST_LIMIT_CONF_KEY


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins to exercise the code paths for tables too large to broadcast."""
    with settings(
        spark,
        {BROADCAST_LIMIT_CONF_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")
