"""DataFrame-to-DataFrame operators of the conversion and its checks."""
