"""Zip archives read back line for line."""

import io
import os
import zipfile

from cinemetric.sources.archives import read_zip_members


def test_zip_round_trip(spark, scratch):
    # Made-up catalogue lines, including a quoted title and a trailing carriage return.
    lines = ['1::"Hi" Said: X (1995)::Comedy', "2::A::B (1990)::C\r", "3::Only (1999)"]
    for name in ("a.zip", "b.zip"):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            z.writestr("movies.dat", "\n".join(lines) + "\n")
            z.writestr("other.dat", "x\n")
        with open(os.path.join(scratch, name), "wb") as fh:
            fh.write(buf.getvalue())
    got = read_zip_members(spark, scratch, "movies.dat").collect()
    assert len(got) == 6
    for r in got:
        assert r.line == lines[r.line_no - 1]
