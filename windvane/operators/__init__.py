"""Distributed operators: windowed and keyed statistics, random picks, global ordering."""
