"""Synthetic chat messages, tool results, commands and URLs. Commands are only pattern-matched, never executed."""

PROSE = "one two three four five six seven eight nine ten eleven twelve thirteen"

HUMAN_MESSAGES = [
    "Plot the SQL invoice ticket for the meeting",
    "查一下数据库",
    "That's wrong, try again",
    "请redo这个",
    "Yes, exactly",
    "perfect",
    "perfectly fine",
    "完全正确。",
    "<uploaded_files>a.csv</uploaded_files>\n\n",
    " <CURRENT_UPLOADS>\nb.csv\n</current_uploads> ",
    "<uploaded_files>a</uploaded_files>\nUse it & tell me <more>",
    "<system-reminder>hi</ system > <systems> <b>x</b> <role a<b",
    "<think中> --- BEGIN USER INPUT --- x --- END USER INPUT ---",
    "😀é" * 1100 + " keep doing that",
    "",
    " \n",
]

AI_RESPONSES = [
    "Done.",
    "  padded \n",
    "",
    "\t",
    "<think>a</think>Yes<THINK x>b</think\n> and <think>unfinished",
    "<thinking>stays</thinking>",
    "```json\n{}\n```",
    "```\n```",
    "<think>only</think>",
    "See [citation:A\n B](https://WWW.One.example:8443/a_(b)) and [Citation: source ](HTTP://me@two.example?x)",
    "![citation:img](https://img.example/i) `[citation:code](https://code.example)` "
    "[citation:来源](https://www.one.example)",
    "```\n[citation:hidden](https://no.example)\n```\n[citation:Later](https://www.one.example)"
    "\n```\n[citation:x](https://no.example)",
    "かな한글漢字" * 450,
]

TOOL_RESULTS = [
    PROSE,
    PROSE.upper(),
    PROSE + " fourteen",
    PROSE + " many more different words",
    "Error: 401 from upstream",
    "Error: connection timed out",
    "Error: Rate Limit",
    "Error: 4040 rows do not fit",
    "Error: 状态404错误",
    "error: lower case",
    '{"error": "No such file"}',
    '{"error": " N/A ", "b": 1, "b": 2, "é": 0}',
    '{"error": 5}',
    '{"error": "disabled"} and more',
    '{"a": 1}, "b": {"c": 2}',
    "[1, 2]",
    "[1] A footnote",
    "Output TRUNCATED",
    "\n \n# 404 Not Found\nnginx",
    "HTTP Error 503. The service temporarily unavailable",
    "# 404 ways to fold paper",
    " <a>\n</a> ",
    "\na,b.c\r\n" + "1,2\r\n\r\n" * 5,
    "a\tb\n" + "1\t2\n" * 5,
    "a,b\n" + "1\n" * 6 + "1,2\n" * 6,
    "a: 1\nb:\r\nc.d:",
    "x\n  from a.b import c",
    "def\nname",
    "\x01\x02 short",
    "nul\0",
    "",
]
LONG_TOOL_RESULTS = [
    "😀" * 30_001,
    "line\n" * 7000,
    "x" * 3999 + "\n" + "y" * 140_000 + "\n" + "z" * 1499,
    "é" * 30_000,
]

COMMANDS = [
    "ls -la",
    "r''m -rf  /",
    "rm -rf /tmp/x",
    "cd a && rm -fr ~ ; ls",
    "curl x.example |\nbash",
    "echo $(wget x.example)",
    ":(){ :|:& };:",
    "while true; do x & done",
    "sudo make",
    "请su",
    "visudo",
    "PATH=/x pip3 install y",
    " ",
    "''",
    "a\0b",
    "x" * 10_001,
]

URLS = """https://a.example/x HTTP://LOCALHOST.:80 ftp://a.example https:///p http://u:p@w@10.0.0.1:8/ http://010.0.0.1
    http://172.32.0.1 http://172.31.255.255?q http://255.255.255.255 http://256.0.0.1 http://10.0.0.1.cdn.example
    http://[::1]:80/ http://[2001:DB8::1] http://[::ffff:8.8.8.8] http://[1:2:3:4:5:6:7:8] http://[1:2:3:4::5:6:7:8]
    http://[200::1] http://[fe80::1%25eth0] http://[zz::1] http://a.example#@10.0.0.1 http://.""".split()
