"""Every job of the library by name, for command-line use and tests."""

from __future__ import annotations

from seriesmatch.plans import companies, delivered, feeds, page_reports, preparation, price_reports, raw_reports, searches

JOBS = {
    name: getattr(module, name)
    for module in (raw_reports, feeds, preparation, companies, delivered, searches, page_reports, price_reports)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", None) == module.__name__
    and getattr(getattr(module, name), "__code__", None) is not None
    and getattr(module, name).__code__.co_varnames[:2] == ("spark", "tables_dir")
}
