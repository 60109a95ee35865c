"""Tests for exchange rate extraction and rate history, using synthetic HTML pages."""

import random
import time
from decimal import Decimal
from itertools import groupby
from statistics import median_low

from tests.support import NOON, after, create_df, pages, collect_sorted_rows, topic
from tillstream.functions.dates import epoch_micros
from tillstream.jobs.master_data import RateHistory
from tillstream.operators import rate_checks, rates
from tillstream.session import temporary_setting
from tillstream.sources.logs import MAX_UNCOMPACTED_BATCHES_KEY, get_time_range
from tillstream.sources.pages import fetch_page, append_page_log, read_pages

RATE_SPAN_TAG = '<span class="text-success">'
SPAN_WITH_SEVEN = f"{RATE_SPAN_TAG}7</span>"

PAGES = {
    f'<span class="x text-success">24,500.50</span>{SPAN_WITH_SEVEN}': "24500.5",
    f"{RATE_SPAN_TAG} <b>24,500</b> </span>": "24500",
    f"{RATE_SPAN_TAG}24.500,50</span>": "24.5005",
    f"{RATE_SPAN_TAG}1.00005</span>": "1.0001",
    f"{RATE_SPAN_TAG}-1e2</span>": "-100",
    "<SPAN id=a\nCLASS = text-success >1</SPAN >": "1",
    """<span title='a > b'class='\ttext-success\n'>1</span>""": "1",
    f"{RATE_SPAN_TAG}<span>1<span>2</span></span><br>3<img src=x/></span>4": "123",
    f"{RATE_SPAN_TAG}1<!-- </span> -->2<script>'</span>9'</script></span>": "12",
    f"{RATE_SPAN_TAG}&nbsp;&#50;4&#x2C;5&comma;0&#48&period;5&nbsp</span>": "24500.5",
    f"{RATE_SPAN_TAG}\xa01&#8239;</span>": "1",
    f"<h1>{RATE_SPAN_TAG}1</h1><p>2</p>": "1",
    f"{RATE_SPAN_TAG}1</b>2": "12",
    f"<!-- {RATE_SPAN_TAG}1</span> --><!-->{SPAN_WITH_SEVEN}": "7",
    f"<SCRIPT type=x>a<b; '{RATE_SPAN_TAG}1</span>'</script ><title>{RATE_SPAN_TAG}2</title>{SPAN_WITH_SEVEN}": "7",
    f"<a title='{RATE_SPAN_TAG}1</span>'>1 < 2 {SPAN_WITH_SEVEN}": "7",
    f"""<span title=" class='text-success'">1</span><span class="a" class="text-success">2</span>{SPAN_WITH_SEVEN}""": "7",
    "<p>filler</p>" * 200_000 + SPAN_WITH_SEVEN + "<p>filler</p>" * 200_000: "7",
    RATE_SPAN_TAG + "<span>" * 300 + "7" + "</span>" * 301 + "8": "7",
    f"{RATE_SPAN_TAG}</span>{SPAN_WITH_SEVEN}": "not_a_number",
    f"{RATE_SPAN_TAG}n/a</span>": "not_a_number",
    f"{RATE_SPAN_TAG}24 500</span>": "not_a_number",
    f"{RATE_SPAN_TAG}&amp;#49;&#0;&#xD800;&#99999999;</span>": "not_a_number",
    f"{RATE_SPAN_TAG}100,000,000</span>": "not_a_number",
    '<span class="text-success-x">3</span><span class="Text-Success">3</span>': "no_element",
    '<div class="text-success">3</div><spans class="text-success">3</spans>': "no_element",
    '<span data-class="text-success">3</span>': "no_element",
    f"<!-- {SPAN_WITH_SEVEN}": "no_element",
    '<span class="text-success"': "no_element",
    "": "no_element",
    None: "no_element",
}
_SCHEMA = "fetch_id bigint, fetched_at timestamp_ntz, http_status int, html string"


def test_rate_extraction_matches_browser_html_parsing(spark):
    pages_df = create_df(
        spark,
        [(fetch_id, NOON, 200, html) for fetch_id, html in enumerate(PAGES)],
        _SCHEMA,
    )
    expected = [
        (
            (fetch_id, rate_or_error, None)
            if rate_or_error.startswith("no")
            else (fetch_id, "ok", Decimal(rate_or_error))
        )
        for fetch_id, rate_or_error in enumerate(PAGES.values())
    ]
    assert (
        collect_sorted_rows(
            rates.extract_rates(pages_df), "fetch_id", "outcome", "rate"
        )
        == expected
    )


def test_failed_fetch_has_no_rate_regardless_of_response_body(spark):
    pages_df = create_df(
        spark,
        [
            (0, NOON, None, SPAN_WITH_SEVEN),
            (1, NOON, 400, SPAN_WITH_SEVEN),
            (2, NOON, 399, SPAN_WITH_SEVEN),
        ],
        _SCHEMA,
    )
    assert collect_sorted_rows(rates.extract_rates(pages_df), "outcome", "rate") == [
        ("fetch_failed", None)
    ] * 2 + [("ok", 7)]


def test_keeps_only_pages_effective_during_batch_time_range(spark):
    pages_df = pages(
        spark, [(after(minutes=minute), "1") for minute in (0, 10, 10, 20, 30, 40)]
    )
    batch_df = topic(spark, [(after(minutes=15), None), (after(minutes=30), None)])
    time_range = get_time_range(batch_df, epoch_micros("arrived_at"))
    assert collect_sorted_rows(
        rates.filter_effective_pages(pages_df, time_range), "fetch_id"
    ) == [(1,), (2,), (3,), (4,)]


def test_page_log_returns_effective_page_after_long_gap(spark, folder):
    with temporary_setting(spark, MAX_UNCOMPACTED_BATCHES_KEY, 1):
        for fetch_id, day in enumerate((-20, -9, 5, 6)):
            append_page_log(
                folder, str(fetch_id), pages(spark, [(after(days=day), "1")], fetch_id)
            )
    time_range = get_time_range(
        topic(spark, [(NOON, None)]), epoch_micros("arrived_at")
    )
    assert collect_sorted_rows(
        rates.filter_effective_pages(read_pages(folder, time_range), time_range),
        "fetch_id",
    ) == [(1,)]


def test_unclosed_span_parse_time_scales_linearly_with_tag_count(spark):
    def time_extraction(tag_count: int) -> float:
        pages_df = create_df(
            spark,
            [(0, NOON, 200, f"{RATE_SPAN_TAG}1{'<br><b><p>,' * (tag_count // 3)}2")],
            _SCHEMA,
        )
        start_time = time.perf_counter()
        assert collect_sorted_rows(rates.extract_rates(pages_df), "rate") == [(12,)]
        return time.perf_counter() - start_time

    assert 20 * time_extraction(20_000) > time_extraction(200_000)


def test_rolling_baseline_spans_block_boundaries(spark, at_scale):
    rate_values = random.Random(5).choices(range(1, 100), k=60)
    rates_df = rates.extract_rates(
        pages(
            spark,
            [(after(minutes=n // 3), str(rate)) for n, rate in enumerate(rate_values)],
        )
    )
    expected = [
        (n, median_low(rate_values[max(n - 9, 0) : n]) if n else None)
        for n in range(60)
    ]
    assert (
        collect_sorted_rows(
            rate_checks.with_baseline(rates_df, block_size=4), "fetch_id", "baseline"
        )
        == expected
    )


def test_late_arriving_pages_split_and_merge_validity_intervals(spark, folder):
    batches = [
        {
            0: "1",
            20: "1",
            40: "2",
            60: "1",
            80: "3",
            100: "3",
            120: None,
            140: "4",
            160: "5",
        },
        {90: None},
        {40: "1"},
        {-20: "1", 75: "3"},
        {200: "5"},
    ]
    history, rate_by_day = RateHistory(folder), {}
    for batch_id, batch in [*enumerate(batches), (0, batches[0])]:
        history.merge(
            pages(
                spark,
                [(after(days=day), rate) for day, rate in batch.items()],
                first_id=100 * batch_id,
            )
        )
        rate_by_day = rate_by_day | batch if batch_id else batch | rate_by_day
        runs = [list(run) for _, run in groupby(sorted(rate_by_day), rate_by_day.get)]
        end_times = [after(days=run[0]) for run in runs[1:]] + [None]
        rate_values = [
            rate_by_day[run[0]] and Decimal(rate_by_day[run[0]]) for run in runs
        ]
        expected = [
            (after(days=run[0]), end, rate, len(run))
            for run, end, rate in zip(runs, end_times, rate_values)
        ]
        assert collect_sorted_rows(history.read()) == expected


def test_successful_and_failed_fetches_are_recorded(spark, folder, tmp_path):
    assert read_pages(folder / "pages").count() == 0
    (tmp_path / "rate.html").write_text(SPAN_WITH_SEVEN)
    for name in ("rate.html", "absent.html"):
        fetch_page((tmp_path / name).as_uri(), folder / "pages")
    assert collect_sorted_rows(
        rates.extract_rates(read_pages(folder / "pages")), "outcome", "rate"
    ) == [("fetch_failed", None), ("ok", 7)]
