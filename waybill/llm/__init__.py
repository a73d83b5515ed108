"""Text corpus preprocessing for language model training.

Each operator has its own module: ``sharding``, ``toxicity``, ``url_filter``, ``neighbours``,
``mixing``, ``simhash``, ``token_files``, ``bm25``, ``packing`` and ``pii``. ``queries`` applies
them to a directory of tables. ``distributed`` contains the shared Spark utilities, and ``kernels``
the vectorized code that runs inside tasks. Nothing else in the library depends on this package.
"""

from waybill.runtime.session import register_module_by_value

register_module_by_value(__name__)
