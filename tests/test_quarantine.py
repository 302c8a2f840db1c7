"""Quarantined rows: with the silver rows they account for every raw row, and each record parses back exactly."""

from __future__ import annotations

import datetime as dt
import json

from starmart.plans.profiling import quarantine_rejected_rows
from starmart.plans.silver import CLEANERS
from starmart.schemas import RAW_SCHEMAS, RAW_TABLES, REQUIRED_COLUMNS
from starmart.sources.tables import RawTables
from tests.conftest import data_dir


def _parse(value, type_name):
    if value is None or type_name != "timestamp_ntz":
        return value
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in value else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(value, fmt)


def test_quarantine_round_trip(spark):
    raw = RawTables(spark, data_dir("odd"))
    q = quarantine_rejected_rows(raw).collect()
    for table in RAW_TABLES:
        rejected = [r for r in q if r.source_table == table]
        kept = CLEANERS[table](raw[table]).count()
        assert kept + len(rejected) == raw[table].count(), table
        fields = RAW_SCHEMAS[table].fields
        parsed = []
        for r in rejected:
            rec = json.loads(r.record)
            assert list(rec) == [f.name for f in fields]
            row = tuple(_parse(rec[f.name], f.dataType.typeName()) for f in fields)
            parsed.append(row)
            missing = [c for c in REQUIRED_COLUMNS[table] if rec[c] is None]
            assert r.missing == ",".join(missing)
        required_null = " OR ".join(f"{c} IS NULL" for c in REQUIRED_COLUMNS[table])
        expected = [tuple(x) for x in raw[table].where(required_null).collect()]

        def key(row):
            return tuple((v is None, str(v)) for v in row)

        assert sorted(parsed, key=key) == sorted(expected, key=key), table
