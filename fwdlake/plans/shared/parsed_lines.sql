@parsed(directive_lines)
