"""A brute-force reading of delivered archives with the Python standard
library, to compare the Spark extraction with."""

from __future__ import annotations

import csv
import io
import re
import zipfile

import duckdb

FIELDS = 109


def archive_rows(root: str, suffix: str | None = None) -> tuple[list, list]:
    """(rows, bad): rows are (path, fields, year, month) of every readable
    ``.zip`` archive (optionally only names ending in ``suffix``); bad are
    (path, reason) of unusable ones."""
    con = duckdb.connect()
    listing = con.execute(
        f"SELECT path, content FROM read_parquet('{root}/flight_archives.parquet')").fetchall()
    rows, bad = [], []
    for path, content in listing:
        if not path.endswith(".zip") or (suffix and not path.endswith(suffix)):
            continue
        m = re.search(r"_([0-9]{4})_([0-9]{1,2})\.zip$", path)
        year, month = m.group(1), m.group(2).zfill(2)
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            member = next((i for i in zf.infolist() if i.filename.endswith(".csv")), None)
            if member is None:
                bad.append((path, "no_csv_member"))
                continue
            text = zf.read(member).decode("utf-8")
        except (zipfile.BadZipFile, OSError, EOFError):
            bad.append((path, "unreadable"))
            continue
        lines = [ln for ln in text.split("\r\n")[1:] if ln]
        for rec in csv.reader(lines):
            fields = (rec + [""] * FIELDS)[:FIELDS]
            rows.append((path, tuple(fields), year, month))
    return rows, bad
