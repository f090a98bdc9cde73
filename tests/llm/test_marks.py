import numpy as np

from cohortspark.llm.marks import Marks


def test_marks_never_miss(spark):
    values = np.random.default_rng(0).integers(-2**63, 2**63, 3000)
    found = spark.createDataFrame([(int(v),) for v in values[:1000]] + [(0,), (-1,), (32768,)], "h long")
    marks = Marks(found, "h", 1 << 20)
    assert marks.may_have(np.append(values[:1000], [0, -1, 32768]).view(np.uint64)).all()
    assert marks.may_have(values[1000:].view(np.uint64)).mean() < 0.01
    assert not Marks(found.limit(0), "h", 1 << 20).may_have(values.view(np.uint64)).any()
