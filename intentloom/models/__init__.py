"""Spark-trained classifiers, user-supplied ONNX exports, and the model bundles used to publish both."""
