"""Two-tower trainer: gradients, learning on planted clusters, and exact reload."""

import numpy as np
import pandas as pd


def test_largest_dots_match_all_products():
    import numpy as np

    from hirelens.operators.vectors import largest_dots

    rng = np.random.default_rng(2)
    q, c = rng.normal(size=(700, 5)), rng.normal(size=(9000, 5)) * rng.gamma(1, size=(9000, 1))
    c[50:60], q[3] = c[40], 0  # equal vectors tie, a zero query ties with everything
    row, col, value = largest_dots(q, c, 7)
    every = np.einsum("id,jd->ij", q, c)
    want = np.argsort(-every, axis=1, kind="stable")[:, :7]
    assert (row.reshape(-1, 7) == np.arange(700)[:, None]).all() and (col.reshape(-1, 7) == want).all()
    assert np.allclose(value.reshape(-1, 7), np.take_along_axis(every, want, 1))
    assert len(largest_dots(q[:2], c[:3], 7)[0]) == 6


def test_stored_stages_leave_no_shuffle_files(spark):
    import time

    from hirelens.session import cut_lineage

    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before = shuffle_files()
    cut_lineage(spark.range(1000).repartition(7, "id"), "numbers")
    deadline = time.time() + 20
    while shuffle_files() - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffle_files() - before
