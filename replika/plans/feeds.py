"""The replication feeds, declared as data.

Each feed names its source table, output columns, key and how rows are selected. Incremental
feeds read only rows changed after the replica's high watermark; full feeds re-read the whole
source and merge it, so rows that disappear from the source stay in the replica. ``tdpur401``
replaces its copy on every run. Feeds whose source is a join or an aggregate declare a
``compose`` function that builds the extract from several source tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replika.functions.cleaning import normalize_values, restore_blank_keys, shift_timestamps
from replika.functions.codes import after_day
from replika.operators.loads import incremental_extract


@dataclass(frozen=True)
class Feed:
    """One replication feed.

    ``where`` builds the base filter from the source DataFrame. ``compose`` replaces the plain
    read: it receives the sources and the watermark and returns the extract projected to
    ``columns``. ``prefer`` lists columns compared first when several rows share a key (after
    the change time), before the other output columns left to right.
    """

    key: str
    source: str
    columns: tuple[str, ...]
    keys: tuple[str, ...]
    incremental: str | None = None
    replace: bool = False
    where: Callable[[DataFrame], Column] | None = None
    compose: Callable[[Mapping, dt.datetime | None], DataFrame] | None = None
    reads: tuple[str, ...] = ()
    prefer: tuple[str, ...] = ()
    blank_keys: tuple[str, ...] = ()
    shifted: tuple[str, ...] = ()

    @property
    def local_table(self) -> str:
        return f"original_{self.key}"

    @property
    def source_table(self) -> str:
        return f"LN_{self.source}"

    @property
    def source_tables(self) -> tuple[str, ...]:
        return self.reads or (self.source,)

    @property
    def order_by(self) -> tuple[str, ...]:
        lead = (self.incremental,) if self.incremental else ()
        return lead + tuple(c for c in self.prefer if c not in lead)

    def extract(self, sources: Mapping, watermark: dt.datetime | None) -> DataFrame:
        """Rows fetched for one run: newer than ``watermark`` for incremental feeds."""
        if self.compose is not None:
            return self.compose(sources, watermark if self.incremental else None)
        src = _table(sources, self.source)
        return incremental_extract(
            src,
            watermark if self.incremental else None,
            column=self.incremental,
            where=self.where(src) if self.where else None,
            columns=self.columns,
        )

    def clean(self, batch: DataFrame) -> DataFrame:
        """Empty text to NULL, blank key codes restored, booking times shifted."""
        out = normalize_values(batch)
        if self.blank_keys:
            out = restore_blank_keys(out, self.blank_keys)
        if self.shifted:
            out = shift_timestamps(out, self.shifted, hours=3)
        return out


def _table(sources, name: str) -> DataFrame:
    return sources.table(name) if hasattr(sources, "table") else sources[name]


def _newer(df: DataFrame, watermark: dt.datetime | None, column: str = "timestamp") -> DataFrame:
    return incremental_extract(df, watermark, column=column)


# Base filters of the sales and shop-floor feeds (calendar dates strictly after the day).
SALES_FROM = dt.date(2020, 1, 1)
OPERATIONS_FROM = dt.date(2023, 12, 31)
INVOICES_FROM = dt.date(2018, 1, 1)


def _invoice_headers(sources: Mapping, watermark) -> DataFrame:
    src = _table(sources, "cisli305")
    return (
        src.where(after_day(F.col("idat"), INVOICES_FROM))
        .groupBy("idat", "brid", "ccur", "itbp")
        .agg(F.max("amti").alias("amti"))
        .select("idat", "brid", "ccur", "amti", "itbp")
    )


def _active_bom(sources: Mapping) -> DataFrame:
    return _table(sources, "tibom300").where(
        (F.col("bmst") == "20") & ~F.col("mitm").startswith("SLS")
    )


def _latest_bom_revision(sources: Mapping, watermark) -> DataFrame:
    return (
        _active_bom(sources)
        .groupBy("bmdl", "mitm")
        .agg(F.max("bmrv").alias("bmrv"))
        .select("bmdl", "bmrv", "mitm")
    )


def _latest_bom_lines(sources: Mapping, watermark) -> DataFrame:
    latest = _active_bom(sources).groupBy("bmdl").agg(F.max("bmrv").alias("bmrv"))
    lines = _table(sources, "tibom310").where(~F.col("sitm").startswith("SLS"))
    return (
        lines.join(latest, ["bmdl", "bmrv"], "inner")
        .groupBy("pono", "sitm", "bmdl", "bmrv")
        .agg(F.max("qana").alias("qana"), F.max("scpf").alias("scpf"))
        .select("pono", "sitm", "qana", "scpf", "bmdl", "bmrv")
    )


def _routing_operations(sources: Mapping, watermark) -> DataFrame:
    ops = _newer(_table(sources, "tirou401"), watermark).where(
        ~F.trim(F.col("mitm")).startswith("SLS")
    )
    names = (
        _table(sources, "tirou450")
        .groupBy("refo")
        .agg(F.max("dsca_bg_BG").alias("dsca_bg_BG"))
    )
    return ops.join(names, "refo", "left").select(
        "opno", "refo", "cwoc", "mitm", "rutm", "mtyp", "prte", "prtm", "rorv", "timestamp",
        "dsca_bg_BG",
    )


def _addresses(sources: Mapping, watermark) -> DataFrame:
    addresses = _table(sources, "tccom130")
    states = _table(sources, "tcmcs143").select(
        F.col("ccty").alias("s_ccty"), F.col("cste").alias("s_cste"), "dsca_bg_BG"
    )
    joined = addresses.join(
        states,
        (addresses["ccty"] == states["s_ccty"]) & (addresses["cste"] == states["s_cste"]),
        "left",
    )
    return joined.select(
        "cadr", "namc_bg_BG", "pstc_bg_BG", "ccit", "ccty", "cste", "telp", "dsca_bg_BG"
    )


FEEDS: tuple[Feed, ...] = (
    Feed(
        "tdsls400", "tdsls400",
        ("orno", "ddat", "corn_bg_BG", "oamt", "ccur", "ofbp", "odat", "hdst", "itbp", "stad",
         "cdec", "timestamp"),
        ("orno",), incremental="timestamp",
        where=lambda df: after_day(df["ddat"], SALES_FROM),
    ),
    Feed(
        "tdsls401", "tdsls401",
        ("oamt", "ofbp", "orno", "ddta", "item", "pric", "odat", "qoor", "timestamp",
         "corn_bg_BG", "pono", "ttyp", "clyn"),
        ("orno", "pono"), incremental="timestamp",
        where=lambda df: after_day(df["ddta"], SALES_FROM),
    ),
    Feed(
        "tisfc001", "tisfc001",
        ("pdno", "mitm", "qrdr", "osta", "cprj", "grid", "qdlv", "timestamp"),
        ("pdno",), incremental="timestamp",
    ),
    Feed(
        "tisfc010", "tisfc010",
        ("opno", "refo", "opst", "cwoc", "rutm", "mtyp", "pdno", "qpli", "qcmp", "timestamp"),
        ("pdno", "opno"), incremental="timestamp",
        where=lambda df: df["pdno"].startswith("SFC") & after_day(df["prdt"], OPERATIONS_FROM),
    ),
    Feed(
        "tcibd001", "tcibd001",
        ("cdf_bcod", "item", "dsca_bg_BG", "cdf_adal_bg_BG", "cuni", "wght", "citg", "cdf_quad"),
        ("item",),
    ),
    Feed(
        "tcibd004", "tcibd004",
        ("aitc_bg_BG", "aitd_bg_BG", "bpid", "citt", "item", "sequencenumber", "timestamp"),
        ("item", "bpid", "citt"), incremental="timestamp",
    ),
    Feed("tirou001", "tirou001", ("cwoc", "dsca_bg_BG", "kowc"), ("cwoc",)),
    Feed("tirou002", "tirou002", ("dsca_bg_BG", "mcno"), ("mcno",)),
    Feed(
        "tccom100", "tccom100", ("nama_bg_BG", "bpid"), ("bpid",),
        where=lambda df: ~df["nama_bg_BG"].contains("TAX") & df["bprl"].isin("2", "4"),
    ),
    Feed(
        "cisli305", "cisli305", ("idat", "brid", "ccur", "amti", "itbp"),
        ("brid", "itbp", "idat"), compose=_invoice_headers,
    ),
    Feed("tdpur400", "tdpur400", ("hdst", "orno", "ccur"), ("orno",)),
    Feed(
        "tdpur401", "tdpur401", ("item", "ddta", "pric", "qidl", "orno", "otbp", "pono"),
        ("orno", "pono", "item"), replace=True,
    ),
    Feed(
        "tibom300", "tibom300", ("bmdl", "bmrv", "mitm"), ("bmdl", "mitm"),
        compose=_latest_bom_revision,
    ),
    Feed(
        "tibom310", "tibom310", ("pono", "sitm", "qana", "scpf", "bmdl", "bmrv"),
        ("bmdl", "pono", "sitm"), compose=_latest_bom_lines,
        reads=("tibom300", "tibom310"), prefer=("bmrv", "qana", "scpf"),
    ),
    Feed(
        "tdisa001", "tdisa001", ("item", "ccur", "cups", "pris", "cvat", "qimo", "timestamp"),
        ("item",), incremental="timestamp",
    ),
    Feed(
        "tirou401", "tirou401",
        ("opno", "refo", "cwoc", "mitm", "rutm", "mtyp", "prte", "prtm", "rorv", "timestamp",
         "dsca_bg_BG"),
        ("mitm", "opno", "rorv"), incremental="timestamp", compose=_routing_operations,
        reads=("tirou401", "tirou450"),
    ),
    Feed(
        "tccom130", "tccom130",
        ("cadr", "namc_bg_BG", "pstc_bg_BG", "ccit", "ccty", "cste", "telp", "dsca_bg_BG"),
        ("cadr",), compose=_addresses, reads=("tccom130", "tcmcs143"),
        blank_keys=("ccty", "cste", "ccit"),
    ),
    Feed(
        "tccom110", "tccom110", ("ofbp", "cdec", "osno", "cadr", "stdt", "endt"), ("ofbp",),
    ),
    Feed(
        "tccom139", "tccom139", ("ccty", "cste", "city", "dsca_bg_BG"),
        ("ccty", "cste", "city"), blank_keys=("ccty", "cste", "city"),
    ),
    Feed(
        "tbptmm120", "bptmm120",
        ("cprj", "cuni", "cwoc", "emno", "endt", "hrea", "hrma", "logn", "mcno", "opno", "orno",
         "perc", "rgdt", "seqn", "sequencenumber", "stdt", "tano", "timestamp", "trdt",
         "username"),
        ("sequencenumber",), incremental="timestamp",
        shifted=("endt", "rgdt", "stdt", "trdt"),
    ),
)

FEEDS_BY_KEY: dict[str, Feed] = {f.key: f for f in FEEDS}

# The midday refresh leaves out the large item master.
MIDDAY_FEEDS: tuple[str, ...] = tuple(f.key for f in FEEDS if f.key != "tcibd001")
ALL_FEEDS: tuple[str, ...] = tuple(f.key for f in FEEDS)
