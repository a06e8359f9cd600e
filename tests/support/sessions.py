"""Spark sessions with configuration overrides."""

# Force the large-data code paths: no broadcasts, blocks of eight positions, all summary levels,
# small Arrow batches and no small-table shortcut.
# The time zone and ANSI mode differ from the defaults because results must not depend on them.
LARGE_DATA_CONF = {
    "spark.flatdock.broadcastBytes": -1,
    "spark.flatdock.blockBits": 3,
    "spark.flatdock.shortFileBytes": 200,
    "spark.flatdock.smallInputBytes": -1,
    "spark.flatdock.smallTableFiles": 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": False,
}


def create_session_with_conf(spark, overrides):
    session = spark.newSession()
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session
