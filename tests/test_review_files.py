"""Line breaks, byte order marks and path rules of review files; all contents are made up."""

from __future__ import annotations

import os

import pytest

from ratecraft.sources import corpus as C
from ratecraft.sources.tables import REVIEW_FILES

CONTENTS = [("", []), ("a", ["a"]), ("a\n", ["a"]), ("a\n\n", ["a", ""]), ("\n", [""]), ("a\r\nb\rc\nd", ["a", "b", "c", "d"]), ("\r\n\r\n", ["", ""]), ("\n\r", ["", ""]),
            ("\ufeff", []), ("\ufeffa\ufeff\nb", ["a\ufeff", "b"]), ("a\u0085b\u2028c\x0cd\x0be\n", ["a\u0085b\u2028c\x0cd\x0be"]), (" \t\n ", [" \t", " "]), ("same\nsame", ["same", "same"])]
OTHER_PATHS = ["train/pos/.1_9.txt", "train/pos/_1_9.txt", "train/pos/.txt", "train/pos/1_9.txt.bak", "train/pos/1_9.TXT", "Train/pos/1_9.txt", "train/unsup/1_9.txt", "x/train/pos/1_9.txt",
               "train/pos/more/1_9.txt", "train/1_9.txt", "/train/pos/1_9.txt", "train/pos/1_9.txt\n", "train//1_9.txt", "", None]


@pytest.mark.parametrize("on_disk", [False, True])
def test_lines_of_each_kind_of_file(spark, tmp_dir, on_disk):
    files = [(f"test/neg/{i} +%41é_2.txt", content) for i, (content, _) in enumerate(CONTENTS)]
    if on_disk:
        os.makedirs(os.path.join(tmp_dir, "test", "neg"))
        for path, content in files:
            with open(os.path.join(tmp_dir, path), "w", encoding="utf-8", newline="") as file:
                file.write(content)
        table = C.read_files(spark, tmp_dir)
    else:
        table = spark.createDataFrame(files, REVIEW_FILES)
    got = sorted((r.path, r.line_no, r.text) for r in C.review_lines(table).where("split = 'test' and label = 0").collect())
    assert got == sorted((files[i][0], n, line) for i, (_, lines) in enumerate(CONTENTS) for n, line in enumerate(lines, 1))


def test_only_exact_paths_are_review_files(spark):
    files = spark.createDataFrame([(p, "text", 4) for p in [*OTHER_PATHS, "train/pos/1 (2)_9.txt", "test/neg/a.b.txt"]] + [("test/pos/1_1.txt", "", 0), ("test/pos/1_2.txt", "\n", 1)],
                                  "path string, content string, length long")
    assert sorted((r.path, r.split, r.label) for r in C.file_manifest(files).collect()) == [
        ("test/neg/a.b.txt", "test", 0), ("test/pos/1_2.txt", "test", 1), ("train/pos/1 (2)_9.txt", "train", 1)]
