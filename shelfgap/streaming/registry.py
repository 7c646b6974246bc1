"""Registry of streaming jobs, keyed by name."""

from shelfgap.streaming.ingest import (
    AlertRefresh,
    ListingIngest,
    SalesIngest,
    WatermarkedSalesIngest,
)
from shelfgap.streaming.regressions import QueueRegressionMonitor
from shelfgap.streaming.rollups import DailyKpiRollup, TrailingDemandRollup
from shelfgap.streaming.watches import DespatchBacklogWatch, HoldRatioMonitor

STREAMS = {
    job.name: job
    for job in (
        ListingIngest,
        SalesIngest,
        WatermarkedSalesIngest,
        AlertRefresh,
        HoldRatioMonitor,
        DespatchBacklogWatch,
        QueueRegressionMonitor,
        DailyKpiRollup,
        TrailingDemandRollup,
    )
}
