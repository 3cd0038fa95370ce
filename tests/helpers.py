import datetime as dt

from triagelake import schemas

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def messages_df(spark, rows):
    """rows: (message_id, body, attributes, seconds_after_T0, attempt)"""
    data = [(m, b, a, T0 + dt.timedelta(seconds=s), n) for m, b, a, s, n in rows]
    return spark.createDataFrame(data, schemas.MESSAGES)


def contracts_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CONTRACTS)


def empty(spark, schema):
    return spark.createDataFrame([], schema)
