"""Large ticket exports: files with columns in any order, and texts that need quoting. Made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from playerpulse.sources.exports import read_ticket_exports

FORWARD = ('@timestamp,PLAYER ID,price,prize,ticketStatus,accessChannel,Game\n'
           '2025-04-01 10:00:00, 7 ,2.50,0,PLAYED,"W,""E""\\B", sun \n'
           '2025-04-01 10:00:00, 7 ,2.50,0,PLAYED,"W,""E""\\B", sun \n'
           '2025-04-01 11:00:00,N/A,1,0,PLAYED,WEB,\n'
           '2025-04-01 12:00:00,8,x,0,PLAYED,WEB,A\n'
           '2025-04-01 12:00:00,8,1,0,null,WEB,A\n')
REVERSE = 'Game,accessChannel,extra,ticketStatus,prize,price,PLAYER ID,@timestamp\nb,APP,?,WON,5,1,9,2025-05-01 00:00:00\n'


def test_columns_are_found_by_name_in_every_file(spark, tmp_path):
    paths = []
    for name, text in [("april file.csv", FORWARD), ("may.csv", REVERSE)]:
        (tmp_path / name).write_text(text, encoding="utf-8")
        paths.append(str(tmp_path / name))
    first = (dt.datetime(2025, 4, 1, 10), "7", Decimal("2.50"), Decimal(0), "PLAYED", 'W,"E"\\B', "SUN")
    expected = [first, first, (dt.datetime(2025, 4, 1, 11), None, Decimal(1), Decimal(0), "PLAYED", "WEB", "NAN"),
                (dt.datetime(2025, 5, 1), "9", Decimal(1), Decimal(5), "WON", "APP", "B")]
    assert sorted(map(tuple, read_ticket_exports(spark, paths).collect()), key=lambda r: r[0]) == expected
    assert read_ticket_exports(spark, []).count() == 0


def test_a_file_without_a_needed_column_is_named(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("@timestamp,price\n", encoding="utf-8")
    with pytest.raises(ValueError, match="bad.csv lacks the columns"):
        read_ticket_exports(spark, [str(tmp_path / "bad.csv")])
