"""DataFrame -> DataFrame building blocks of the weekly report and its checks."""
