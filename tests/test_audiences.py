"""Shared audiences and search texts, on clicks made up here."""

from __future__ import annotations

from collections import Counter
from itertools import permutations
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.sql import functions as F

from gridpulse.functions.web import search_text
from gridpulse.operators import audiences
from gridpulse.plans import batch, batch_sql
from tests.support import duck


@pytest.mark.parametrize("sets_a_task", [7, 1000])
def test_a_crawler_that_saw_every_course_is_dealt_out(spark, monkeypatch, sets_a_task):
    monkeypatch.setattr(audiences, "SETS_A_TASK", sets_a_task)
    seen = {"crawler": set(range(1, 60)), "a": {1, 2}, "b": {2, 3, 1}, "c": {5}, "d": set(range(20, 45)), None: {1, 2}}
    clicks = spark.createDataFrame([(ip, c) for ip, own in seen.items() for c in own for _ in range(2)], "ip string, course_id int")
    want = Counter(pair for ip, own in seen.items() if ip for pair in permutations(own, 2))
    got = {(r.course_id, r.other): r.shared for r in audiences.shared_members(clicks, "ip", "course_id").collect()}
    assert got == want
    top = audiences.related_courses(clicks, top=3).where("course_id = 2").orderBy("course_rank").collect()
    assert [tuple(r) for r in top] == [(2, 1, 1, 3), (2, 2, 3, 2), (2, 3, 4, 1)]


def plain_search_text(referrer: str) -> str | None:
    _, mark, query = referrer.partition("?")
    pieces = [p for p in query.partition("#")[0].split("&") if p.startswith(("q=", "wd="))] if mark else []
    if not pieces:
        return None
    coded = pieces[0].partition("=")[2].replace("+", " ")
    hexadecimal = set("0123456789abcdefABCDEF")
    if any(len(part) < 2 or not set(part[:2]) <= hexadecimal for part in coded.split("%")[1:]):
        return None
    try:
        return unquote_to_bytes(coded).decode() or None
    except UnicodeDecodeError:
        return None


def test_search_text_from_addresses(spark):
    addresses = [
        "http://s.example/?q=spark+sql", "http://s.example/?a=1&wd=%E6%97%A5%e6%9c%ac&q=x", "s?q=&q=later", "s?xq=1", "s?q=a%2", "s?q=%zz",
        "s?q=%+1", "s?q=%FF", "s?q=%C3x%A9", "s?q=%EF%BF%BD", "s?q=�%41", "s?q=a#q=b", "s#q=a?q=b?c", "-", "", "s?q= A ", "s?Q=1",
        "s?q=%26%3D%2B", "s?b&q=1=2", "s?q=日本+é", "s?q=%ED%A0%80", "s?q=two\nlines"]
    frame = spark.createDataFrame([(a,) for a in addresses], "a string").select("a", search_text(F.col("a")).alias("text"))
    assert {r.a: r.text for r in frame.collect()} == {a: plain_search_text(a) for a in addresses}


@pytest.mark.parametrize("tables", ["sf_mid", "odd_dir"])
def test_search_terms_equal_a_plain_count(spark, request, tables):
    base = request.getfixturevalue(tables)
    clicks = duck(base).sql(batch_sql._with(batch_sql.CLICK_LINES_CTE, "SELECT course_id, referrer FROM course_clicks")).fetchall()
    want = Counter((c, plain_search_text(r or "")) for c, r in clicks)
    got = {(r.course_id, r.search_text): r.click_count for r in batch.course_search_terms(spark, base).collect()}
    assert got == {k: n for k, n in want.items() if k[1] is not None}
    assert got
