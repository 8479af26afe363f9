"""Rule data: plausibility bounds, scoring coefficients and climate estimates.

The tables are plain data so that callers can pass their own. Lookups take the
first entry, in the order written, whose name matches (see
``altimark.operators.matching.first_rule_match``), so the order is part of the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Plausibility bounds per gender table, in lookup order: (event, kind, min, max).
# Kind "time" bounds are seconds, "distance" bounds metres; both are inclusive.
PLAUSIBILITY_BOUNDS = {
    "M": [
        ("100 Metres", "time", 9.57, 11.0),
        ("200 Metres", "time", 19.18, 22.0),
        ("400 Metres", "time", 43.02, 50.0),
        ("300 Metres", "time", 30.80, 35.0),
        ("600 Metres", "time", 67.13, 80.0),
        ("1000 Metres", "time", 131.95, 170.0),
        ("2000 Metres", "time", 284.78, 360.0),
        ("3000 Metres", "time", 422.75, 550.0),
        ("Two Miles", "time", 472.66, 550.0),
        ("3000 Metres Steeplechase", "time", 486.46, 600.0),
        ("5 Kilometres", "time", 756.0, 950.0),
        ("10 Kilometres", "time", 1576.0, 1900.0),
        ("15 Kilometres", "time", 2525.0, 3000.0),
        ("20 Kilometres", "time", 3377.0, 4000.0),
        ("Half Marathon", "time", 3668.0, 4500.0),
        ("10 Miles Road", "time", 2707.0, 3200.0),
        ("3000 Metres Race Walk", "time", 665.0, 900.0),
        ("5000 Metres Race Walk", "time", 1134.0, 1400.0),
        ("10000 Metres Race Walk", "time", 2316.0, 2700.0),
        ("20000 Metres Race Walk", "time", 4666.0, 5400.0),
        ("5 Kilometres Race Walk", "time", 1134.0, 1400.0),
        ("10 Kilometres Race Walk", "time", 2316.0, 2700.0),
        ("20 Kilometres Race Walk", "time", 4666.0, 5400.0),
        ("30 Kilometres Race Walk", "time", 7199.0, 8200.0),
        ("35 Kilometres Race Walk", "time", 8399.0, 9600.0),
        ("50 Kilometres Race Walk", "time", 12396.0, 14000.0),
        ("800 Metres", "time", 100.90, 130.0),
        ("1500 Metres", "time", 205.99, 260.0),
        ("One Mile", "time", 223.12, 280.0),
        ("5000 Metres", "time", 757.34, 900.0),
        ("10000 Metres", "time", 1577.52, 1800.0),
        ("Marathon", "time", 7298.0, 9000.0),
        ("110 Metres Hurdles", "time", 12.79, 15.0),
        ("400 Metres Hurdles", "time", 45.93, 55.0),
        ("High Jump", "distance", 1.5, 2.46),
        ("Long Jump", "distance", 5.0, 8.96),
        ("Triple Jump", "distance", 10.0, 18.30),
        ("Pole Vault", "distance", 3.0, 6.24),
        ("Shot Put", "distance", 8.0, 23.38),
        ("Discus Throw", "distance", 30.0, 74.09),
        ("Hammer Throw", "distance", 40.0, 86.75),
        ("Javelin Throw", "distance", 40.0, 98.49),
    ],
    "F": [
        ("100 Metres", "time", 10.48, 12.0),
        ("200 Metres", "time", 21.33, 24.0),
        ("400 Metres", "time", 47.59, 55.0),
        ("300 Metres", "time", 34.13, 38.0),
        ("600 Metres", "time", 73.24, 90.0),
        ("1000 Metres", "time", 149.33, 185.0),
        ("2000 Metres", "time", 318.57, 400.0),
        ("3000 Metres", "time", 486.10, 620.0),
        ("One Mile", "time", 252.55, 300.0),
        ("Two Miles", "time", 540.32, 620.0),
        ("3000 Metres Steeplechase", "time", 558.77, 700.0),
        ("5 Kilometres", "time", 850.0, 1050.0),
        ("10 Kilometres", "time", 1771.0, 2150.0),
        ("15 Kilometres", "time", 2812.0, 3300.0),
        ("20 Kilometres", "time", 3899.0, 4500.0),
        ("Half Marathon", "time", 4078.0, 5100.0),
        ("10 Miles Road", "time", 3049.0, 3600.0),
        ("3000 Metres Race Walk", "time", 749.0, 1000.0),
        ("5000 Metres Race Walk", "time", 1288.0, 1600.0),
        ("10000 Metres Race Walk", "time", 2643.0, 3200.0),
        ("20000 Metres Race Walk", "time", 5466.0, 6500.0),
        ("5 Kilometres Race Walk", "time", 1288.0, 1600.0),
        ("10 Kilometres Race Walk", "time", 2643.0, 3200.0),
        ("20 Kilometres Race Walk", "time", 5466.0, 6500.0),
        ("35 Kilometres Race Walk", "time", 10199.0, 11500.0),
        ("50 Kilometres Race Walk", "time", 14413.0, 16500.0),
        ("800 Metres", "time", 113.27, 140.0),
        ("1500 Metres", "time", 230.06, 280.0),
        ("5000 Metres", "time", 851.14, 1000.0),
        ("10000 Metres", "time", 1771.77, 2100.0),
        ("Marathon", "time", 8168.0, 10800.0),
        ("100 Metres Hurdles", "time", 12.19, 15.0),
        ("400 Metres Hurdles", "time", 50.67, 60.0),
        ("High Jump", "distance", 1.3, 2.10),
        ("Long Jump", "distance", 4.5, 7.53),
        ("Triple Jump", "distance", 9.0, 15.75),
        ("Pole Vault", "distance", 2.5, 5.07),
        ("Shot Put", "distance", 7.0, 22.64),
        ("Discus Throw", "distance", 25.0, 76.81),
        ("Hammer Throw", "distance", 35.0, 82.99),
        ("Javelin Throw", "distance", 25.0, 72.29),
    ],
}

# Power-law scoring coefficients per gender table, in lookup order: (event, A, B, C).
# Score is A * |B - r| ^ C for times and A * |r - B| ^ C for distances.
SCORING_COEFFICIENTS = {
    "M": [
        ("100 Metres", 28.67, 18.0, 1.81),
        ("200 Metres", 6.674, 38.0, 1.81),
        ("400 Metres", 1.745, 82.0, 1.81),
        ("800 Metres", 0.1444, 254.0, 1.81),
        ("1500 Metres", 0.0504, 480.0, 1.81),
        ("5000 Metres", 0.00283, 2100.0, 1.81),
        ("10000 Metres", 0.0008436, 4200.0, 1.81),
        ("110 Metres Hurdles", 6.544, 28.5, 1.92),
        ("400 Metres Hurdles", 0.8722, 95.5, 1.88),
        ("3000 Metres Steeplechase", 0.004711, 1254.0, 1.88),
        ("High Jump", 625.1, 0.75, 1.4),
        ("Long Jump", 79.42, 1.4, 1.4),
        ("Triple Jump", 27.37, 2.5, 1.4),
        ("Pole Vault", 142.2, 1.0, 1.35),
        ("Shot Put", 51.8, 1.5, 1.05),
        ("Discus Throw", 12.28, 4.0, 1.1),
        ("Hammer Throw", 13.17, 7.0, 1.05),
        ("Javelin Throw", 7.58, 7.0, 1.15),
        ("300 Metres", 2.139, 65.0, 1.81),
        ("600 Metres", 0.2414, 185.0, 1.81),
        ("1000 Metres", 0.0601, 375.0, 1.81),
        ("2000 Metres", 0.02174, 720.0, 1.81),
        ("3000 Metres", 0.007944, 1200.0, 1.81),
        ("One Mile", 0.04907, 500.0, 1.81),
        ("Two Miles", 0.013154, 1050.0, 1.81),
        ("5 Kilometres", 0.002768, 2100.0, 1.81),
        ("10 Kilometres", 0.0008375, 4200.0, 1.81),
        ("15 Kilometres", 0.000407, 6300.0, 1.81),
        ("20 Kilometres", 0.0002434, 8400.0, 1.81),
        ("Half Marathon", 0.00143, 5400.0, 1.81),
        ("Marathon", 0.0004865, 10800.0, 1.81),
        ("10 Miles Road", 0.0003, 7200.0, 1.81),
        ("3000 Metres Race Walk", 0.003503, 1800.0, 1.81),
        ("5000 Metres Race Walk", 0.001396, 3000.0, 1.81),
        ("10000 Metres Race Walk", 0.0004205, 6000.0, 1.81),
        ("20000 Metres Race Walk", 0.0001251, 12000.0, 1.81),
        ("5 Kilometres Race Walk", 0.00139, 3000.0, 1.81),
        ("10 Kilometres Race Walk", 0.0004214, 6000.0, 1.81),
        ("20 Kilometres Race Walk", 0.0001255, 12000.0, 1.81),
        ("30 Kilometres Race Walk", 0.0000634, 18000.0, 1.81),
        ("35 Kilometres Race Walk", 0.00004824, 21000.0, 1.81),
        ("50 Kilometres Race Walk", 0.00002723, 30000.0, 1.81),
    ],
    "F": [
        ("100 Metres", 18.6, 21.0, 1.81),
        ("200 Metres", 5.217, 42.5, 1.81),
        ("400 Metres", 1.377, 91.7, 1.81),
        ("800 Metres", 0.115936, 285.0, 1.81),
        ("1500 Metres", 0.04106, 535.0, 1.81),
        ("5000 Metres", 0.00213, 2400.0, 1.81),
        ("10000 Metres", 0.00064, 4800.0, 1.81),
        ("100 Metres Hurdles", 9.31, 26.7, 1.835),
        ("400 Metres Hurdles", 0.671, 107.0, 1.88),
        ("3000 Metres Steeplechase", 0.003303, 1465.0, 1.88),
        ("300 Metres", 1.789, 72.0, 1.81),
        ("600 Metres", 0.1903, 210.0, 1.81),
        ("1000 Metres", 0.04778, 425.0, 1.81),
        ("2000 Metres", 0.01626, 820.0, 1.81),
        ("3000 Metres", 0.005886, 1380.0, 1.81),
        ("One Mile", 0.03708, 570.0, 1.81),
        ("Two Miles", 0.00972, 1200.0, 1.81),
        ("5 Kilometres", 0.002119, 2400.0, 1.81),
        ("10 Kilometres", 0.000641, 4800.0, 1.81),
        ("15 Kilometres", 0.0003061, 7200.0, 1.81),
        ("20 Kilometres", 0.0001841, 9600.0, 1.81),
        ("Half Marathon", 0.0008882, 6300.0, 1.81),
        ("Marathon", 0.00029305, 12600.0, 1.81),
        ("10 Miles Road", 0.0002112, 8400.0, 1.81),
        ("3000 Metres Race Walk", 0.0024365, 2100.0, 1.81),
        ("5000 Metres Race Walk", 0.00093, 3600.0, 1.81),
        ("10000 Metres Race Walk", 0.0002728, 7200.0, 1.81),
        ("20000 Metres Race Walk", 0.00008003, 14400.0, 1.81),
        ("5 Kilometres Race Walk", 0.000934, 3600.0, 1.81),
        ("10 Kilometres Race Walk", 0.0002733, 7200.0, 1.81),
        ("20 Kilometres Race Walk", 0.0000808, 14400.0, 1.81),
        ("35 Kilometres Race Walk", 0.00003187, 25200.0, 1.81),
        ("50 Kilometres Race Walk", 0.00001765, 36000.0, 1.81),
        ("High Jump", 869.0, 0.75, 1.4),
        ("Long Jump", 105.53, 1.4, 1.4),
        ("Triple Jump", 34.86, 2.5, 1.4),
        ("Pole Vault", 194.6, 1.0, 1.35),
        ("Shot Put", 55.75, 1.5, 1.05),
        ("Discus Throw", 12.18, 3.0, 1.1),
        ("Hammer Throw", 13.26, 4.0, 1.05),
        ("Javelin Throw", 9.983, 3.0, 1.15),
    ],
}

# Estimated mean monthly temperatures (°C, January to December) for athletics
# cities that may lack readings. A venue is tagged with the first entry whose
# substring it contains (case-sensitive); the tag is the weather city.
CLIMATE_ESTIMATES = [
    ("Sacramento", "SACRAMENTO", "Mediterranean", [10, 13, 16, 20, 25, 30, 33, 32, 28, 22, 15, 10]),
    ("Eugene", "EUGENE", "Temperate", [5, 7, 10, 13, 17, 21, 24, 24, 20, 15, 9, 5]),
    ("Austin", "AUSTIN", "Subtropical", [10, 13, 18, 23, 28, 32, 35, 35, 31, 25, 18, 12]),
    ("Berlin", "BERLIN", "Continental", [0, 1, 5, 9, 14, 17, 19, 19, 15, 10, 5, 2]),
    ("Monaco", "MONACO", "Mediterranean", [9, 10, 13, 16, 20, 24, 27, 27, 23, 19, 13, 10]),
    ("Lausanne", "LAUSANNE", "Temperate", [1, 3, 7, 11, 16, 20, 22, 21, 17, 12, 6, 2]),
    ("Kingston", "KINGSTON", "Tropical", [25, 25, 26, 27, 28, 29, 29, 29, 28, 27, 26, 25]),
    ("Des Moines", "DES MOINES", "Continental", [-5, -2, 5, 12, 18, 24, 26, 25, 20, 13, 5, -2]),
    ("Palo Alto", "SAN FRANCISCO", "Mediterranean", [10, 12, 13, 15, 16, 17, 17, 18, 19, 17, 14, 11]),
    ("Walnut", "LOS ANGELES", "Mediterranean", [14, 15, 16, 18, 20, 22, 24, 25, 24, 21, 17, 14]),
    ("Indianapolis", "INDIANAPOLIS", "Continental", [-2, 1, 7, 14, 20, 25, 27, 26, 22, 15, 8, 1]),
    ("Gainesville", "GAINESVILLE", "Subtropical", [11, 14, 18, 22, 26, 29, 31, 31, 29, 24, 18, 13]),
    ("Knoxville", "KNOXVILLE", "Subtropical", [3, 6, 11, 16, 21, 26, 28, 27, 23, 17, 11, 5]),
    ("Doha", "DOHA", "Desert", [18, 20, 25, 30, 36, 41, 42, 41, 38, 32, 26, 20]),
]

# Older linear score: timed events by first keyword (keyword, base, points per second),
# measured events by first keyword (keyword, points per metre).
LINEAR_TIME_RULES = [("100m", 9.5, 200.0), ("200m", 19.0, 100.0), ("mile", 220.0, 5.0), ("marathon", 7260.0, 0.5)]
LINEAR_TIME_DEFAULT = (0.0, 2.0)
LINEAR_DISTANCE_RULES = [("shot put", 50.0), ("javelin", 12.5), ("high jump", 435.0), ("long jump", 118.0)]
LINEAR_DISTANCE_DEFAULT = 25.0

RULE_SCHEMA = T.StructType([
    T.StructField("rule_table", T.StringType(), False),
    T.StructField("rule_order", T.IntegerType(), False),
    T.StructField("rule_event", T.StringType(), False),
])


def bounds_frame(spark: SparkSession, bounds: dict | None = None) -> DataFrame:
    """Bounds as rows (rule_table, rule_order, rule_event, min_time, max_time, min_distance, max_distance)."""
    rows = []
    for table, entries in (bounds or PLAUSIBILITY_BOUNDS).items():
        for order, (event, kind, lo, hi) in enumerate(entries):
            timed = kind == "time"
            rows.append((table, order, event,
                         float(lo) if timed else None, float(hi) if timed else None,
                         None if timed else float(lo), None if timed else float(hi)))
    schema = T.StructType(RULE_SCHEMA.fields + [
        T.StructField(n, T.DoubleType(), True)
        for n in ("min_time", "max_time", "min_distance", "max_distance")
    ])
    return spark.createDataFrame(rows, schema)


def coefficients_frame(spark: SparkSession, coefficients: dict | None = None) -> DataFrame:
    """Coefficients as rows (rule_table, rule_order, rule_event, coef_a, coef_b, coef_c)."""
    rows = [
        (table, order, event, float(a), float(b), float(c))
        for table, entries in (coefficients or SCORING_COEFFICIENTS).items()
        for order, (event, a, b, c) in enumerate(entries)
    ]
    schema = T.StructType(RULE_SCHEMA.fields + [
        T.StructField(n, T.DoubleType(), False) for n in ("coef_a", "coef_b", "coef_c")
    ])
    return spark.createDataFrame(rows, schema)


def estimates_frame(spark: SparkSession, estimates: list | None = None) -> DataFrame:
    """One row per estimated city and month: (city, climate, month, temperature)."""
    rows = [
        (city, climate, month, float(t))
        for _, city, climate, temps in (estimates or CLIMATE_ESTIMATES)
        for month, t in enumerate(temps, start=1)
    ]
    schema = T.StructType([
        T.StructField("city", T.StringType(), False),
        T.StructField("climate", T.StringType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("temperature", T.DoubleType(), False),
    ])
    return spark.createDataFrame(rows, schema)
