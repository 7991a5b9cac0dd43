"""Main text of web pages, by wrappers inferred from the pages of each host.

The page marks much of what isn't main text by its elements and their names
(``page_tree``).  What remains is aligned with the other pages of the host
(``page_wrappers``): parts that stand there with the same text are the host's
template, and the slots hold the page's own text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import page_wrappers
from postlens.llm.page_tree import Element, main_element, parse, without_asides
from postlens.llm.page_wrappers import Wrapper
from postlens.llm.tables import written
from postlens.sources.tables import read_table

#: Hosts whose wrappers a task holds before it hands them on.
MOST_HOSTS = 1000


def content(html: str) -> Element:
    """The article of a page, or else the page, without menus, notices and the like."""
    page = parse(html)
    without_asides(page)
    return main_element(page)


def main_text(html: str, fixed: list[str] | None = None) -> str:
    """Blocks of main text joined by line feeds, without the ``fixed`` parts of the host's wrapper."""
    return "\n".join(page_wrappers.own_blocks(content(html), [] if fixed is None else fixed))


def templates(pages: DataFrame) -> DataFrame:
    """``(host, fixed)``: for each host with a template, its wrapper's fixed parts.

    ``pages`` has host and html.  Each task infers one wrapper for each of its
    hosts, and these are aligned with each other, so a host gathers as many
    wrappers as there are tasks, however many pages it has.
    """
    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Wrapper] = {}

        def hand_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([w.to_json() for w in found.values()], pa.string())],
                                               ["host", "wrapper"])
            found.clear()
            return batch

        for batch in batches:
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                page = content(html.as_py())
                if page.size:
                    wrapper = page_wrappers.of_page(page)
                    found[host] = page_wrappers.align(found[host], wrapper) if host in found else wrapper
                if len(found) > MOST_HOSTS:
                    yield hand_on()
        yield hand_on()

    def join(table: pa.Table) -> pa.Table:
        whole = reduce(page_wrappers.align, map(Wrapper.from_json, table["wrapper"].to_pylist()))
        return pa.table({"host": table["host"][:1], "fixed": pa.array([page_wrappers.fixed_parts(whole)], pa.list_(pa.string()))})

    return (pages.select("host", "html").mapInArrow(infer, "host string, wrapper string")
            .groupBy("host").applyInArrow(join, "host string, fixed array<string>").where(F.size("fixed") > 0))


def with_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """All columns of ``pages`` and ``main_text``.

    Null and empty pages give an empty text.  Pages without a usable address
    share one nameless host.  Repeated rows stay and agree, and count as one
    page for the template; a column named ``main_text`` is replaced.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    host = F.regexp_extract(F.lower(F.coalesce(F.col(url_col), F.lit(""))), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1)
    known = written(templates(pages.select(host.alias("host"), html.alias("html"))), "html-text")

    @F.pandas_udf("string")
    def extract(html: pd.Series, fixed: pd.Series) -> pd.Series:
        return pd.Series([main_text(*row) for row in zip(html, fixed)], dtype=object)

    kept = [name for name in pages.columns if name.lower() != "main_text"]
    rows = pages.select(F.struct(*(F.col(f"`{name}`") for name in kept)).alias("row"), host.alias("host"), html.alias("html"))
    return rows.join(known, "host", "left").select("row.*", extract("html", "fixed").alias("main_text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return with_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
