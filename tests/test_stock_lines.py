"""Stock-file line rules: Spark's column expressions against a plain-Python reading of the
same rules, on generated lines (all made up for the test)."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.sources import stock_file

HEADER = "inv_date_sk,inv_item_sk,inv_quantity_on_hand,inv_warehouse_sk"
LONG_MAX = 2**63 - 1


def expected(line: str):
    """(skip, reason, values) by the written rules."""
    body = line[:-1] if line.endswith("\r") else line
    if body.strip(" ") == "" or body.replace(" ", "").lower() == HEADER:
        return True, None, None
    fields = [f.strip(" ") for f in body.split(",")]
    if len(fields) != 4:
        return False, "field_count", None
    if fields[0] == "" or fields[1] == "" or fields[3] == "":
        return False, "null_key", None
    for f in fields:
        if f and not (re.fullmatch(r"-?[0-9]+", f) and -LONG_MAX - 1 <= int(f) <= LONG_MAX):
            return False, "not_integer", None
    return False, None, tuple(int(f) if f else None for f in fields)


field = st.one_of(
    st.integers(-10**6, 10**7).map(str),
    st.sampled_from(["", " ", "n/a", "+5", "-", "1e3", "99999999999999999999", "-9223372036854775808",
                     "9223372036854775807", "9223372036854775808", "4\r", " 12 ", "0x10", "١٢"]),
)
line = st.one_of(
    st.lists(field, min_size=0, max_size=6).map(",".join),
    st.sampled_from(["", "   ", "\r", HEADER, " INV_DATE_SK, inv_item_sk ,inv_quantity_on_hand,inv_warehouse_sk\r"]),
).flatmap(lambda s: st.sampled_from([s, s + "\r", s + "\r\r", " " + s]))


@settings(max_examples=25, deadline=None)
@given(st.lists(line, min_size=1, max_size=40))
def test_classify_matches_rules(spark, lines):
    rows = [("f", i, text) for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r["line_no"]: r for r in stock_file.classify(df).collect()}
    for i, text in enumerate(lines):
        skip, reason, values = expected(text)
        r = got[i]
        assert r["skip"] == skip, (text, r)
        if not skip:
            assert r["reason"] == reason, (text, r)
        if values is not None:
            assert (r["inv_date_sk"], r["inv_item_sk"], r["inv_quantity_on_hand"], r["inv_warehouse_sk"]) == values
