"""Helpers for tracking the Spark jobs and stages triggered by a block of code."""

import uuid
from contextlib import contextmanager


@contextmanager
def started_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the jobs started inside the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    job_ids = []
    sc.addJobTag(tag)
    try:
        yield job_ids
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc._jsc.sc().statusTracker().getJobIdsForTag(tag)


def get_stage_metrics(spark, job_ids):
    """Return the metrics for each stage executed by the given jobs."""
    tracker = spark.sparkContext.statusTracker()
    status_store = spark.sparkContext._jsc.sc().statusStore()
    stage_ids = sorted(
        {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
    )
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return [stage for stage in stages if stage.numCompleteTasks()]
