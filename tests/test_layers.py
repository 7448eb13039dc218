import ast
import re
from pathlib import Path

import pytest

import tillwatch

LAYERS = [
    "schemas",
    "session",
    "functions",
    "runtime",
    "skew",
    "operators",
    "sources",
    "streaming",
    "plans",
]


@pytest.mark.parametrize("layer", LAYERS[2:])
def test_package_does_not_import_higher_layers(layer):
    for file in Path(tillwatch.__file__).with_name(layer).glob("*.py"):
        imports = [
            node.module
            for node in ast.walk(ast.parse(file.read_text()))
            if isinstance(node, ast.ImportFrom)
        ]
        imported_layers = {
            module.split(".")[1]
            for module in imports
            if module.startswith("tillwatch.")
        }
        assert imported_layers <= set(LAYERS[: LAYERS.index(layer) + 1]), file


def test_no_other_package_imports_llm_package():
    root = Path(tillwatch.__file__).parent
    non_llm_files = [
        file for file in root.rglob("*.py") if not file.is_relative_to(root / "llm")
    ]
    assert [
        file
        for file in non_llm_files
        if re.search(r"^\s*(from|import) .*\bllm\b", file.read_text(), re.MULTILINE)
    ] == []
