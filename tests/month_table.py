"""A twelve-month climate table (2024) with known correlation, ridge and smoothing results.

One reading per month from one station per month (station_id = month - 1, so the ten
folds are (month - 1) mod 10). The expected values in the tests were computed
independently from these twelve rows.
"""

import datetime as dt

from pyspark.sql import SparkSession

from hazardlens.functions import MONTH_NAMES
from hazardlens.sources.tables import SCHEMAS, CLIMATE_MONTHS

EVENT_COUNT = [28, 34, 31, 9, 4, 10, 11, 27, 17, 9, 26, 29]
TEMPERATURE = [29.12, 29.09, 29.35, 30.44, 31.35, 30.24, 28.48, 28.67, 29.47, 29.99, 29.26, 28.19]
HUMIDITY = [79.35, 78.97, 78.84, 74.37, 66.23, 70.13, 71.33, 69.87, 69.97, 72.23, 77.53, 82.81]
WIND_SPEED = [1.68, 2.07, 2.16, 2.13, 2.16, 2, 2.13, 2.23, 2.4, 1.97, 2, 1.9]
RAINFALL = [303, 580.5, 545, 364.1, 97, 177.7, 36, 82, 68, 191, 257, 266.4]


def month_readings(spark: SparkSession):
    rows = [
        (
            m,
            2024,
            MONTH_NAMES[m],
            EVENT_COUNT[m],
            float(TEMPERATURE[m]),
            float(HUMIDITY[m]),
            float(WIND_SPEED[m]),
            float(RAINFALL[m]),
            dt.datetime(2024, m + 1, 28, 12, 0),
        )
        for m in range(12)
    ]
    return spark.createDataFrame(rows, SCHEMAS[CLIMATE_MONTHS])
