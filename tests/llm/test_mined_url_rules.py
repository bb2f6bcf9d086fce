"""Rules mined from URLs hold at any number of pages. All addresses are made up for the test."""

from __future__ import annotations

from ledgerhawk.llm.url_filter import judge_urls


def test_a_few_dozen_listed_pages_make_a_rule_among_many_others(spark):
    """The list covers 30 of 40 pages of one host; the other ten are judged like them, though they are few among 20,000 pages."""
    spam = [f"http://lucky-wheel.example.com/{'de' if k < 30 else 'en'}/{k}" for k in range(40)]
    plain = [f"http://site{k % 500}.example.com/en/{k}" for k in range(20_000)]
    pages = spark.createDataFrame(list(enumerate(spam + plain)), "page_id long, url string")
    blocked = {r.page_id for r in judge_urls(pages).where("verdict = 'block'").collect()}
    assert blocked == set(range(40))
