"""Second-pass matching for bank lines that the reconciliation left unmatched.

A single account and day can have millions of unmatched lines, so these matchers all avoid a cross
join between statement lines and ledger lines.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
