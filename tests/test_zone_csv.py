"""Text of the published zone file comes back unchanged."""
import csv

from paylens.sources.zone_csv import read_zone_lookup_csv


def test_text_is_unchanged(spark, scratch):
    rows = [(1, "N/A", " Zone ", ""), (2, "Île, \"the\" isle", "back\\slash\\", "a\nb"), (3, "null", "\\\"", "c\r\nd"), (4, "\t", "'", "\"\""), (5, "", "", "")]
    with open(f"{scratch}/zones.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_NONNUMERIC, lineterminator="\n")
        writer.writerow(["LocationID", "Borough", "Zone", "service_zone"])
        writer.writerows(rows)
    got = read_zone_lookup_csv(spark, f"{scratch}/zones.csv")
    assert got.dtypes == [("zone_id", "int"), ("Borough", "string"), ("zone_name", "string"), ("service_zone", "string")]
    assert sorted(map(tuple, got.collect())) == rows
