"""The command-line runner exposes every job and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from tarmac.__main__ import main


def test_command_writes_the_result(spark, root):
    out = os.path.join(tempfile.mkdtemp(prefix="tarmac-cli-"), "top")
    main(["top_airlines", os.path.join(root, "sf0.001"), "--output", out, "--show", "0"])
    written = spark.read.parquet(out)
    assert written.columns == ["aerolinea", "pasajeros"]
    assert written.count() == 10
