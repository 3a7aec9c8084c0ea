"""JVM-native column expressions that parse and format raw values. Invalid input yields null."""
