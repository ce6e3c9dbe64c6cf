"""CSV snapshots: round trips of awkward text, ragged records, conversion and missing days."""

import os
import tempfile

import pytest
from staylens.schemas import REGISTRY_BRONZE, REVIEWS_BRONZE
from staylens.sources import csv_files as cf

# Made-up review texts that stress the CSV format.
AWKWARD = ['comma, inside', 'a "quoted" word', 'two\nlines', 'ends with \\', '  padded  ', '', 'NULL', None]


def _reviews(spark):
    rows = [(1, i, "2024-01-01", 7, "Bo", t) for i, t in enumerate(AWKWARD)]
    return spark.createDataFrame(rows, REVIEWS_BRONZE)


def test_ragged_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = ",".join(REVIEWS_BRONZE.fieldNames())
    # Made-up records: one complete, one short, one long.
    lines = [header, "1,2,2024-01-01,3,Ann,fine", "4,5,2024-01-02", "6,7,2024-01-03,8,Bo,ok,extra"]
    with open(os.path.join(root, "plain.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    import gzip
    with gzip.open(os.path.join(root, "gz.csv.gz"), "wt") as f:
        f.write("\n".join(lines) + "\n")
    with cf.session_conf(spark, cf.STRICT_READ_CONF):
        out = cf.read_ragged(spark, os.path.join(root, "gz.csv.gz"), os.path.join(root, "plain.csv"),
                             REVIEWS_BRONZE.fieldNames()).collect()
    gz = {r.id: r for r in out if r.file == "gzip"}
    plain = {r.id for r in out if r.file == "plain"}
    assert set(gz) == {"2", "5", "7"} and plain == {"2"}
    assert gz["5"].comments is None and gz["7"].comments == "ok"


def test_header_binding_and_conversion(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(root, "reg.csv")
    # A made-up registry file with a reordered, mixed-case header and an extra column.
    with open(path, "w") as f:
        f.write("WARD_NAME,Operator_Registration_Number,_ID,EXTRA,ward_number\n")
        f.write('North,"STR-1 ",1,x,3\n')
        f.write("South,STR-2,abc,y,4\n")
        f.write("East,NULL,2,z,\n")
    with cf.session_conf(spark, cf.STRICT_READ_CONF):
        out = cf.read_bronze(spark, path, REGISTRY_BRONZE, strict=True).collect()
    assert [(r._id, r.operator_registration_number, r.ward_number, r.ward_name, r.unit) for r in out] == [
        (1, "STR-1 ", 3, "North", None), (2, None, None, "East", None)]


def test_integer_text_rules(spark):
    from staylens.schemas import LISTINGS_BRONZE
    names = LISTINGS_BRONZE.fieldNames()
    vals = [("1.5", "2"), ("2.5", "3"), (" 42 ", "42"), ("-2.5", "-3"), ("9007199254740993", "9007199254740993"),
            ("9223372036854775808", None), ("x", None), ("", "null")]
    rows = []
    for v, _ in vals:
        d = dict.fromkeys(names)
        d.update({"id": "1", "beds": v})
        rows.append(tuple(d[n] for n in names))
    text = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    got = [r.beds for r in cf.coerce_skip_errors(text, LISTINGS_BRONZE).collect()]
    assert got == [2, 3, 42, -3, 9007199254740993, None]


def test_infer_schema(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(root, "x.csv")
    with open(path, "w") as f:
        f.write("a,b,c,d,e\n1,1.5,2024-01-01,x,\n2,2,2024-02-30,y,NULL\n")
    got = [(r.column_name, r.inferred_type, r.non_empty) for r in cf.infer_csv_schema(spark, path).collect()]
    assert got == [("a", "bigint", 2), ("b", "double", 2), ("c", "string", 2), ("d", "string", 2),
                   ("e", "string", 0)]
