import os

import pytest

from feedlake.operators.lifecycle import lifecycle_parse, write_log_files
from feedlake.plans.inputs import Capture
from feedlake.plans.log_files import load_log_folder

# Log text made up for the test: blank lines, carriage returns, a line that is cut in a character, and no final line feed.
TEXT = ("first\n\n  é | x \r\n" + "".join(f"line {i} {'ü' * (i % 50)}\r\n" for i in range(300)) + "\n\nlast\nunfinished é").encode()


@pytest.fixture()
def small_stretches(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    spark.conf.set("spark.sql.files.openCostInBytes", 100)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def store(folder, name, data):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(data)


def lines_of(df):
    return sorted((r.log_file, r.line_no, r.line, r.load) for r in df.collect())


def wanted(name, data, loads):
    whole = data.split(b"\n")[:-1]
    return [(name, i + 1, line.decode(), next(n for n, size in loads if data[:size].count(b"\n") > i)) for i, line in enumerate(whole)]


def test_growing_files_continue_where_the_last_load_stopped(spark, scratch_dir, small_stretches):
    folder, dest = f"{scratch_dir}/logs", f"{scratch_dir}/loaded"
    # The second size cuts a character; the third adds only what was still missing of a line.
    sizes = [5, TEXT.index("ü".encode()) + 1, 4000, len(TEXT)]
    for load, size in enumerate(sizes, 1):
        store(folder, "a/one [x].log", TEXT[:size])
        if load > 2:
            store(folder, "two.log", b"\xef\xbb\xbfmark\nend\n")
        found = load_log_folder(spark, folder, dest)
    loads = list(enumerate(sizes, 1))
    assert lines_of(found) == sorted(wanted("a/one [x].log", TEXT, loads) + [("two.log", 1, "mark", 3), ("two.log", 2, "end", 3)])
    assert lines_of(load_log_folder(spark, folder, dest)) == lines_of(found)


def test_written_log_files_load_as_the_lines_they_came_from(spark, odd, scratch_dir):
    lines = Capture(spark, odd).log_lines.select("log_file", "line_no", "line").distinct().limit(2000)
    ordered = lines.selectExpr("log_file", "row_number() over (partition by log_file order by line_no) as line_no", "line")
    write_log_files(ordered, f"{scratch_dir}/text")
    loaded = load_log_folder(spark, f"{scratch_dir}/text", f"{scratch_dir}/loaded")
    assert sorted((r.line_no, r.line) for r in loaded.collect()) == sorted((r.line_no, r.line) for r in ordered.collect())
    assert lifecycle_parse(loaded)[0].count() == lifecycle_parse(ordered)[0].count() > 0
