"""Small made-up telemetry for unit tests (invented values, not real cycler data)."""

from pyspark.sql import SparkSession

from cellsight.schemas import CELL_TELEMETRY, SERIES_SPECS


def specs(spark: SparkSession):
    return spark.createDataFrame([("CS2", 1.1, "LiCoO2", "prismatic", 4.2, 2.7),
                                  ("CX2", 1.35, "LiCoO2", "prismatic", 4.2, 2.7)], SERIES_SPECS)


def telemetry(spark: SparkSession, cycles: dict, cell: str = "CS2_T", series: str = "CS2",
              file: str = "f1.xlsx", samples: int = 10, start_row: int = 1):
    """Discharge-only samples: ``cycles`` maps cycle index to discharge capacity (Ah)."""
    rows, r = [], start_row
    for ci, cap in cycles.items():
        for k in range(samples):
            rows.append((f"raw/{series}/{cell}/{file}", "Channel_1-001", r, None, ci, 7,
                         float(k), -1.0, 3.8 - 0.02 * k, 0.0, cap * (k + 1) / samples, 25.0))
            r += 1
    return spark.createDataFrame(rows, CELL_TELEMETRY)


def linear_fade(n_cycles: int, fade: float, nominal: float = 1.1):
    return {c: max(nominal - fade * c, 0.5) for c in range(1, n_cycles + 1)}
