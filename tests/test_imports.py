"""The library stands alone: every module imports without the entry file
or the check helpers."""

import subprocess
import sys

CODE = """
import importlib, pkgutil, sys, tessera
for mod in pkgutil.walk_packages(tessera.__path__, "tessera."):
    importlib.import_module(mod.name)
assert not {m.split(".")[0] for m in sys.modules} & {"__spark_entry__", "_checks"}
"""


def test_library_imports_alone():
    subprocess.run([sys.executable, "-c", CODE], check=True)
