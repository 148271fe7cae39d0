"""Test that task code is pickled by value, so executors do not need the package installed."""

import importlib
import inspect
import pkgutil
import subprocess
import sys

from pyspark import cloudpickle

from wakeline import llm


def test_all_functions_and_classes_unpickle_without_package_installed():
    module_names = (
        f"{llm.__name__}.{module.name}"
        for module in pkgutil.iter_modules(llm.__path__)
        if module.name != "__main__"
    )
    members = [
        member
        for name in module_names
        for member in vars(importlib.import_module(name)).values()
        if (inspect.isfunction(member) or inspect.isclass(member))
        and member.__module__ == name
    ]
    script = "import pickle, sys; sys.modules['wakeline'] = None; pickle.load(sys.stdin.buffer)"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(members),
        capture_output=True,
    )
    assert result.returncode == 0, result.stderr.decode()
