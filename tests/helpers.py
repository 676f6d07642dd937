"""Builders for small hand-made input tables."""

from __future__ import annotations


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write ``{name: (rows, ddl_schema)}`` as ``folder/<name>.parquet`` and return ``folder``."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def weather_line(year: str, sign: str, magnitude: str, quality: str, station: str = "01234599999", date_rest: str = "01011200") -> str:
    """A fixed-width weather line: station [4,15), date [15,23), time [23,27), reading at 87-92."""
    head = "0000" + station + year + date_rest[:4] + date_rest[4:]
    body = head.ljust(87, "0")
    return body + sign + magnitude + quality + "00000"


def flagged_line(value: str, keys: tuple[str, str, str, str], flag: str, extra: int = 0) -> str:
    fields = ["1", "2016-01-01", "D1", value] + ["0"] * 25 + list(keys) + ["note"] * extra + [flag]
    return ",".join(fields)


def song_line(song: str, artist: str, duration: str, year: str) -> str:
    fields = [song, "album", artist, duration] + ["1.0"] * 161 + [year, "S1", "A1"]
    return ",".join(fields)
