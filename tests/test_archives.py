"""Zip member reader over archives the test builds."""

import os
import tempfile
import zipfile

from biaslens.sources.archives import zip_member_lines


def test_reads_chosen_members_line_by_line(spark):
    folder = tempfile.mkdtemp(prefix="biaslens-zip-")
    # Made-up archive contents: a nested member, a CRLF line, an empty line and an unwanted member.
    with zipfile.ZipFile(os.path.join(folder, "a.zip"), "w") as zf:
        zf.writestr("ml/ratings.dat", "1::2::3.0::10\r\n\n4::5::1.5::20")
        zf.writestr("ml/readme.txt", "ignore me\n")
    with zipfile.ZipFile(os.path.join(folder, "b.zip"), "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("ratings.dat", "\ufeff7::8::5.0::30\n")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not an archive\n")
    got = sorted(tuple(r) for r in zip_member_lines(spark, folder, members=["ratings.dat"]).collect())
    assert got == [
        ("a.zip", "ml/ratings.dat", 1, "1::2::3.0::10\r"),
        ("a.zip", "ml/ratings.dat", 2, ""),
        ("a.zip", "ml/ratings.dat", 3, "4::5::1.5::20"),
        ("b.zip", "ratings.dat", 1, "\ufeff7::8::5.0::30"),
    ]
    assert zip_member_lines(spark, folder).count() == 5
    empty = tempfile.mkdtemp(prefix="biaslens-zip-empty-")
    assert zip_member_lines(spark, empty).count() == 0
