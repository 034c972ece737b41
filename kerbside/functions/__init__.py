"""Column expressions for the fleet's units and text formats. All use Spark SQL built-ins, with no Python UDFs."""
