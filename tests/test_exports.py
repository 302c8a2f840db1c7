"""Exports with columns in any order and damaged records."""

from __future__ import annotations

import os

import pytest

from starmart.schemas import RAW_SCHEMAS
from starmart.sources.exports import load_exports

SCHEMA = RAW_SCHEMAS["raw_sellers"]
HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"


def _files(folder, **texts):
    os.makedirs(f"{folder}/in")
    for name, text in texts.items():
        with open(f"{folder}/in/{name}.csv", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return f"{folder}/in"


def test_every_record_is_loaded_or_set_aside(spark, scratch_dir):
    # Made-up files: short, long and mistyped records are damaged on purpose.
    uri = _files(
        scratch_dir,
        a=HEADER + 's1,1037,"sao paulo, centro",SP\ns2,,,\ns3,n/a,rio,RJ\ns4,10,rio\ns5,10,rio,RJ,more\ns1,1037,"sao paulo, centro",SP\n',
        b="\ufeffnote,seller_state,seller_city,seller_zip_code_prefix,seller_id\n,SP,santos,11,s6\nresent,SP,santos,11\n",
        c=HEADER,
        d="",
    )
    sound, damaged = load_exports(spark, uri, SCHEMA, f"{scratch_dir}/sellers")
    centre = ("s1", 1037, "sao paulo, centro", "SP")
    assert sorted(map(tuple, sound.collect()), key=str) == [centre, centre, ("s2", None, None, None), ("s6", 11, "santos", "SP")]
    assert sound.columns == SCHEMA.fieldNames()
    assert {(os.path.basename(r.file), r.damaged_record) for r in damaged.collect()} == {
        ("a.csv", "s3,n/a,rio,RJ"), ("a.csv", "s4,10,rio"), ("a.csv", "s5,10,rio,RJ,more"), ("b.csv", "resent,SP,santos,11"),
    }


def test_a_file_without_a_column_stops_the_load(spark, scratch_dir):
    uri = _files(scratch_dir, a="seller_id,seller_city\ns1,rio\n")
    with pytest.raises(ValueError, match="seller_zip_code_prefix, seller_state"):
        load_exports(spark, uri, SCHEMA, f"{scratch_dir}/sellers")


def test_files_without_a_line_hold_nothing(spark, scratch_dir):
    sound, damaged = load_exports(spark, _files(scratch_dir, a=""), SCHEMA, f"{scratch_dir}/sellers")
    assert sound.schema == SCHEMA and sound.count() == damaged.count() == 0
