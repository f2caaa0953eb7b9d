"""Count the rows that Spark reads from files."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def count_input_records(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total input records across all stages it triggered."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids() -> set[int]:
        context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    prior_job_ids = get_job_ids()
    action()
    stages = {
        stage
        for job in get_job_ids() - prior_job_ids
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = [stage for stage in stages if tracker.getStageInfo(stage)]
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in tracked_stages
    )
