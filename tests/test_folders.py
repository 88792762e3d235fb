"""Plain folders of statements and exports with odd names and contents, all made up for the tests."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tradelens.sources.folders import export_lines, folder_files, peek_exports, with_visible_names

HEAD = "ticket,opening_time_utc,closing_time_utc,type,lots,symbol,profit,comment"
TRADE = "7100,2024-03-06 08:00:00,2024-03-06 09:00:00,buy,0.10,{},{},{}"
EXPORTS = {
    "exports/b/7001/a.csv": f"{HEAD}\n{TRADE.format('EURUSDm', '1.50', 'one')}\n\n",
    "exports/b/7001/_hidden.csv": f"{HEAD}\r\n{TRADE.format('GBPUSDm', '2.50', '')}\r\n",
    "exports/b/7002/.dot + 100%.csv": f"{HEAD}\n{TRADE.format('USDJPYm', '-3.00', 'x')}\n",
    "exports/_old/7003/plus + 5%25 é.csv": f"{HEAD}\n{TRADE.format('USDCHFm', '4.00', 'x')}\n",
    "exports/b/7001/breaks.csv": f"{HEAD}\n" + TRADE.format("AUDUSDm", "5.00", '"said ""hi"",\nthen left"') + "\n" + TRADE.format("NZDUSDm", "6.00", "y"),
    "exports/b/7001/wide.csv": f"{HEAD}\n{TRADE.format('EURUSDm', '7.00', 'x')},,\n",
    "exports/b/7001/short.csv": f"{HEAD}\n7101,2024-03-06 08:00:00,2024-03-06 09:00:00,buy,0.10,XAGUSDm,8.00\n7102,,\n",
    "exports/b/7001/ledger.csv": "﻿pnl,symbol,close_time,open_time\n9.00,BTCUSDm,2024.03.06 09:00:00,N/A\n--,BTCUSDm,2024.03.06 09:00:00,N/A\n",
    "exports/b/7001/no_profit.csv": "ticket,opening_time_utc,closing_time_utc,symbol\n1,2,3,4\n",
    "exports/b/7001/header.csv": HEAD,
    "exports/b/7001/empty.csv": "",
    "exports/b/7001/other.CSV": f"{HEAD}\n{TRADE.format('IGNORED', '1.00', '')}\n",
}


def saved(files, scratch):
    root = tempfile.mkdtemp(prefix="plain-", dir=scratch)
    for path, text in files.items():
        place = os.path.join(root, path)
        os.makedirs(os.path.dirname(place), exist_ok=True)
        with open(place, "w", encoding="utf-8", newline="") as file:
            file.write(text if path.endswith("csv") or path.endswith("CSV") else "Content-Type: text/plain\n\n" + text)
    return root


def as_table(spark, files):
    return spark.createDataFrame([(p, len(t.encode()), bytearray(t.encode())) for p, t in files.items()], "path string, length long, content binary")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("name", ["big.csv", "_big.csv"])
def test_a_large_export_is_read_by_many_tasks(spark, scratch, name):
    line = TRADE.format("EURUSDm", "1.00", "a comment")
    root = saved({f"exports/b/7001/{name}": "\n".join([HEAD, *[line] * 20_000])}, scratch)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        lines = export_lines(peek_exports(with_visible_names(folder_files(spark, root))))
        parts = lines.groupBy(F.spark_partition_id()).count().collect()
        assert len(parts) >= 10 and sum(r["count"] for r in parts) == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
