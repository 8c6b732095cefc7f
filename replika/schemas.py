"""Declared schemas of the ERP source tables.

Names follow the ERP's short codes. Text is ``string``, codes and statuses ``int``, booking
sequence numbers ``bigint``, quantities and money ``decimal(18,4)`` and times
``timestamp_ntz`` holding UTC wall time.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "s": T.StringType(),
    "i": T.IntegerType(),
    "l": T.LongType(),
    "d": T.DecimalType(18, 4),
    "t": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """Build a schema from ``"name:type name:type ..."`` with the one-letter codes above."""
    fields = []
    for part in spec.split():
        name, code = part.rsplit(":", 1)
        fields.append(T.StructField(name, _TYPES[code], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    # Item master and unit conversions.
    "tcibd001": _schema(
        "item:s dsca_bg_BG:s cdf_bcod:s cdf_adal:s cdf_adal_bg_BG:s cuni:s citg:s cpln:s "
        "seab_bg_BG:s dscb_bg_BG:s wght:d cdf_quad:d"
    ),
    "tcibd003": _schema("item:s unit:s conv:d"),
    "tcibd004": _schema(
        "item:s bpid:s citt:s aitc_bg_BG:s aitd_bg_BG:s sequencenumber:i timestamp:t"
    ),
    "tdisa001": _schema("item:s ccur:s cups:s pris:d cvat:s qimo:d timestamp:t"),
    # Partners, addresses and lookups.
    "tccom100": _schema("bpid:s nama_bg_BG:s bprl:s"),
    "tccom110": _schema("ofbp:s cdec:s osno:s cadr:s stdt:t endt:t"),
    "tccom130": _schema(
        "cadr:s namc_bg_BG:s pstc_bg_BG:s ccit:s ccty:s cste:s telp:s"
    ),
    "tccom139": _schema("ccty:s cste:s city:s dsca_bg_BG:s"),
    "tcmcs143": _schema("ccty:s cste:s dsca_bg_BG:s"),
    "tcmcs052": _schema("cprj:s dsca_bg_BG:s seab:s"),
    "tcmcs061": _schema("cpln:s dsca_bg_BG:s"),
    # Production.
    "tisfc001": _schema(
        "pdno:s mitm:s cprj:s grid:s rgrp:s osta:i qrdr:d qdlv:d qoor:d cdld:t rdld:t timestamp:t"
    ),
    "tisfc010": _schema(
        "pdno:s opno:i refo:s opst:i cwoc:s mtyp:s tano:s rutm:d qpli:d qcmp:d mvtm:d mopr:d "
        "prdt:t timestamp:t"
    ),
    "ticst001": _schema("pdno:s pono:i opno:i sitm:s ques:d qucs:d"),
    "cprrp010": _schema("orno:s mitm:s sitm:s opno:i kotr:i qana:d"),
    "tibom300": _schema("bmdl:s bmrv:s mitm:s bmst:s"),
    "tibom310": _schema("bmdl:s bmrv:s pono:i sitm:s qana:d scpf:d"),
    "tirou001": _schema("cwoc:s dsca_bg_BG:s kowc:i"),
    "tirou002": _schema("mcno:s dsca_bg_BG:s"),
    "tirou003": _schema("tano:s dsca_bg_BG:s"),
    "tirou401": _schema(
        "mitm:s opno:i rorv:s refo:s cwoc:s mtyp:s rutm:d prte:d prtm:d timestamp:t"
    ),
    "tirou450": _schema("refo:s dsca_bg_BG:s"),
    "bptmm120": _schema(
        "sequencenumber:l orno:s opno:i seqn:i cprj:s cuni:s cwoc:s emno:s logn:s mcno:s tano:s "
        "username:s perc:i hrea:d hrma:d stdt:t endt:t rgdt:t trdt:t timestamp:t"
    ),
    # Sales.
    "tdsls400": _schema(
        "orno:s corn_bg_BG:s ccur:s ofbp:s itbp:s stad:s cdec:s hdst:i oamt:d ddat:t odat:t "
        "timestamp:t"
    ),
    "tdsls401": _schema(
        "orno:s pono:i item:s ofbp:s corn_bg_BG:s ttyp:s clyn:i oamt:d pric:d qoor:d qidl:d "
        "ddta:t odat:t timestamp:t"
    ),
    # Stock and purchasing.
    "whinr140": _schema("item:s cwar:s qhnd:d"),
    "tdpur400": _schema("orno:s ccur:s otbp:s hdst:i"),
    "tdpur401": _schema(
        "orno:s pono:i item:s otbp:s cuqp:s pric:d qoor:d qidl:d oamt:d ddta:t ddtb:t"
    ),
    # Finance.
    "cisli305": _schema("idat:t brid:s ccur:s amti:d itbp:s"),
    "tfacr200": _schema(
        "ttyp:s ninv:i itbp:s docd:t ccur:s amnt:d vata:d dued:t balc:d orno:s vaty:i"
    ),
    "tfacp256": _schema(
        "idoc:i iamt:d icur:s ityp:s item:s orno:s iqan:d data:t apry:i"
    ),
}

# Run log of replication runs: one row per table key.
SYNC_LOG_SCHEMA = _schema("table_name:s last_sync:t status:s rows_affected:l")


def schema_of(name: str) -> T.StructType:
    """Declared schema of a source table; raises ``KeyError`` for unknown names."""
    return SCHEMAS[name]
