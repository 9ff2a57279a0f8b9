"""DataFrame -> DataFrame building blocks of the tracker."""
