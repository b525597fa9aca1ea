"""Run the README's Python examples as written."""

import re
from pathlib import Path


def run_example(placeholder_path: str, actual_path: str) -> None:
    """Run the single example that references `placeholder_path`, substituting `actual_path`."""
    readme = (Path(__file__).parents[2] / "README.md").read_text(encoding="utf-8")
    (example,) = (
        code
        for code in re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
        if placeholder_path in code
    )
    exec(example.replace(placeholder_path, actual_path), {})
