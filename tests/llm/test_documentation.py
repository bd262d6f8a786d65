import re
from pathlib import Path

from panelcast import llm
from panelcast.llm.queries import read_table


def test_readme_example_runs(spark, tiny_dir):
    namespace = {
        "docs": read_table(spark, tiny_dir, "documents"),
        "labels": read_table(spark, tiny_dir, "labels"),
    }
    [example] = re.findall(
        r"```python\n(.*?)```",
        Path(llm.__file__).with_name("README.md").read_text(),
        re.DOTALL,
    )
    exec(example, namespace)
    texts = [row.text for row in namespace["clean"].collect()]
    assert namespace["docs"].count() / 2 < len(texts) == len(set(texts))
