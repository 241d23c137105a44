import re
from importlib import resources

from millrace import llm


def test_readme_example_runs(spark, sample, tmp_path):
    readme = resources.files(llm).joinpath("README.md").read_text("utf-8")
    namespace = {"spark": spark, "tables": sample.folder, "output": tmp_path}
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert {(row.lang, row.source) for row in namespace["mix"].collect()} == {
        ("en", "src0"),
        ("en", "src1"),
    }
