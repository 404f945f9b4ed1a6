from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql.functions import col

from tests.comparison import read_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
)
from wattloom.llm.line_dedup import drop_boilerplate, extract_host, html_to_text
from wattloom.llm.queries import site_boilerplate
from wattloom.runtime import create_small_dataframe

SCHEMA = "page_id long, host string, text string"


def test_drops_lines_by_per_site_page_frequency(session):
    rng = Random(1)
    line_probabilities = {
        "menu": 0.9,
        " menu ": 0.2,
        "": 0.9,
        "often": 0.25,
        "edge": 0.1,
        "seldom": 0.04,
    }
    pages = []
    for page_id, host in enumerate(
        ["big"] * 300 + ["small"] * 20 + ["tiny"] * 3 + [None, ""] * 10
    ):
        lines = [
            line
            for line, probability in line_probabilities.items()
            if rng.random() < probability
        ] + [generate_prose(page_id, 6)] * 7
        pages.append((page_id, host, "\n".join(rng.sample(lines, len(lines)))))
    pages += [(None, "big", text) for text in [*EDGE_CASE_TEXTS, "menu"]] + pages[:2]
    pages += [
        (page_id, "tied", "one tenth" if page_id < 5 else str(page_id))
        for page_id in range(50)
    ]

    host_page_counts = Counter(host for _, host, _ in pages)
    line_page_counts = Counter()
    for _, host, text in pages:
        line_page_counts.update(
            {(host, line.strip(" ")) for line in (text or "").split("\n")}
        )

    def reference_drop_boilerplate(host: str | None, text: str | None) -> tuple:
        lines = [] if text is None else text.split("\n")
        counts = [
            line_page_counts[host, line.strip(" ")] if host and line.strip(" ") else 0
            for line in lines
        ]
        retained_lines = [
            line
            for line, count in zip(lines, counts)
            if count < 5 or 10 * count <= host_page_counts[host]
        ]
        return (
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )

    result = drop_boilerplate(
        with_conflicting_columns(create_small_dataframe(session, pages, SCHEMA)), "host"
    )
    assert set(result.columns) == {
        "page_id",
        "host",
        "text",
        "n_dropped_lines",
        *CONFLICTING_COLUMNS,
    }
    actual = Counter(
        map(
            tuple,
            result.select(
                "page_id", "host", "text", "n_lines", "n_dropped_lines"
            ).collect(),
        )
    )
    assert actual == Counter(
        (page_id, host, *reference_drop_boilerplate(host, text))
        for page_id, host, text in pages
    )
    assert {host for _, host, *_, n_dropped in actual if n_dropped} == {"big", "small"}


def test_extracts_host_and_visible_text(spark):
    # The URLs and HTML are synthetic.
    url_cases = {
        "HTTP://me@WWW.A.example:80/x?y=//z": "www.a.example",
        "//[::1]/": "[::1]",
        "no url": None,
        None: None,
    }
    messy_html = '<html><script>x="</p>"</script><P a="b">1 <b>&lt;</b> 2</p>\n<!-- <p> --><li>&amp;lt; <br>a < b'
    html_cases = {
        messy_html: "1 < 2\n&lt; \na < b",
        "<p>cut off<style>p {": "cut off",
        "<p>" * 20_000 + "<" * 20_000: "<" * 20_000,
        None: None,
    }
    pages = create_small_dataframe(
        spark, zip(url_cases, html_cases), "url string, html string"
    )
    actual = pages.select(extract_host(col("url")), html_to_text(col("html"))).collect()
    assert actual == list(zip(url_cases.values(), html_cases.values()))


def test_query_preserves_all_pages_and_uses_no_python_udfs(
    spark, sample_folder, capsys
):
    result = site_boilerplate(spark, sample_folder)
    rows = result.collect()
    assert len(rows) == len(read_rows(sample_folder, "pages"))
    assert (
        0
        < sum(row.n_dropped_lines for row in rows)
        < sum(row.n_lines for row in rows) / 2
    )
    result.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange hash"))


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_boilerplate(create_small_dataframe(spark, [], SCHEMA), "host").collect()
        == []
    )
