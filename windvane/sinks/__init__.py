"""Writers: result files, the message topic and the console."""
