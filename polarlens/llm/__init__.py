"""Operations that turn a raw text collection into language-model training data.

Functions of this package that run inside tasks travel with the tasks, so the
package need not be installed on the executors.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
