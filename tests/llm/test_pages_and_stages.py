"""Odd pages, and pipeline stages on tables with clashing column names or no rows. All texts are made up."""

from __future__ import annotations

import time

import pytest
from liftlab.llm import html_extraction

PASSAGE = "the quick brown fox jumps over the lazy dog again and again"


def texts_of(page: str) -> str:
    return "".join(text or "\n" for _, text in html_extraction.parse(page)[1])


def test_apostrophes_in_unquoted_attributes_end_no_text():
    page = "<p>One <a title=it's href=x>link</a> and it's here.</p><p data-x='a>b' class=\"c>d\">Two</p><p hidden=>Three</p>"
    assert texts_of(page).split("\n") == ["", "One link and it's here.", "", "Two", "", "Three", ""]


@pytest.mark.parametrize("part", ["<a ", "<div>", "</i><b>", "<i><li>", '<a x="', "<!", "<a =", "<p title='"])
def test_reading_time_grows_with_the_length(part):
    start = time.perf_counter()
    html_extraction.parse(part * (1_000_000 // len(part)) + ">")
    assert time.perf_counter() - start < 20


@pytest.fixture()
def folder(spark, scratch_dir):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir
