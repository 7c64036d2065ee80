"""formgraph: turn web-form submissions stored as entity-attribute-value rows
into process graphs, flowchart text and SVG diagrams with Spark DataFrames.

The package is organised as:

* ``sources``   -- table readers with declared schemas, the result-table
                   snapshot store and the diagram file exporter;
* ``functions`` -- reusable column expressions (parsing, escaping, time);
* ``operators`` -- DataFrame-to-DataFrame steps of the conversion and the
                   data-quality checks;
* ``plans``     -- end-to-end jobs and reports built from the operators;
* ``streaming`` -- Structured Streaming jobs over the header change feed.
"""

__version__ = "0.1.0"
