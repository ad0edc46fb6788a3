"""The library stands alone: every module imports without a Spark session or helper folders."""

from __future__ import annotations

import importlib
import os
import pkgutil

import patfold

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_all_modules_import():
    for module in pkgutil.walk_packages(patfold.__path__, "patfold."):
        importlib.import_module(module.name)
