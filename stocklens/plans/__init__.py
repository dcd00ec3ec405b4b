"""Ready-to-run jobs over a folder of ERP tables.

Every plan is a function ``(spark, data_dir, settings=DEFAULTS) -> DataFrame``. Plans that write
tables also take ``output_dir``. ``PLANS`` registers them by name for the command line.
"""

from inspect import getmembers, isfunction

from stocklens.plans import (
    classes,
    data_quality,
    demand,
    files,
    predictions,
    products,
    reports,
    staging,
    steps,
    streams,
)

PLAN_MODULES = (
    reports,
    files,
    staging,
    demand,
    products,
    classes,
    data_quality,
    predictions,
    streams,
    steps,
)

PLANS = {
    name: plan
    for module in PLAN_MODULES
    for name, plan in getmembers(module, isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}
