"""Programming vocabulary that is rare in prose, extracted once from identifiers in common Python libraries."""

CODE_WORDS = """
aborted abs access account acos acosh adapter add aes after agg aggregate aiter alert alias all allocate allocated
allocation allocations allow almost analyze and anext annotations any api app append approx arange arg args argument
arithmetic array arrays arrow as asbinary asc ascii asin asinh assert assertion async asyncio at atan atanh atexit attr
attribute attributes auth author available avg avgx avgy backends base basic batch batches before between bigint bin
binary bit bitmap bitwise block blocking bool boolean breakpoint broadcast broken bround btrim bucket buffer buffered
buffering build builtin builtins by byte bytearray bytes cache cached call callable cancelled capacity capitalize
capture cardinality casefold cases cast catalog cbrt ceil ceiling center cert channel char character check checkpoint
child chr chunked class classmethod cleanup cleanups client close coalesce code codec col collate collation collect
collections cols column columns compact compile completions complex compress compressed concat config connect
connection construct contains context conv convert copy copyright corr cos cosh cot count cov covar cpp cpu crc create
credits critical cross crosstab csc csv cube cume curdate current currentframe data database date dateadd datediff
datepart day dayname dayofmonth dayofweek dayofyear days db debug decay decimal decode decompress decrypt default
defined degrees delattr delete dense deprecate deprecation desc describe description deserialize device dict dictionary
diff difference dir directory dirs disable dist distinct divide division divmod do doc double down drop dropna dt dtype
dtypes duplicates duration element ellipsis elt empty enable encode encoded encoding encrypt end endswith enter entries
entry enumerate env environment eq equal equality error estimate eval event every ex except exception exceptions exec
executable execution exists exit exp expandtabs expected expired explain explode expm expr extension extract factorial
factory fail failure false fatal field file files filesystem fillna filter filterer finalization find first firstlineno
fixed flag flatten float floating floor for forall foreach foreign fork format formatter found frame freq from
frozenset func function functools future ge generated generator generic geogfromwkb geomfromwkb get getattr
getattribute getbit getitem getnewargs getstate global globals greater greatest group groupby grouping gt half handler
handlers has hasattr hash have head header help hex hint histogram hll holder host hour hours html hypot id if ifnull
ilike impl implemented import importlib in include incomplete increasing indentation index infer info init initcap
inline input insert inspect instance instr int integer intercept internal interrupt interrupted intersect intersection
interval into invalid io ipc ipython is isalnum isalpha isascii isdecimal isdigit isidentifier isinstance islower isnan
isnotnull isnull isnumeric isprintable isspace issubclass istitle isupper item items iter iterable iteration iterator
java jemalloc job join json key keyboard keys kll kurtosis label lag large last lateral lcase le lead least left len
length less level levenshtein lib libhdfs libraries library license like limit line list listagg lit ljust ln load
loader local locals localtimestamp locate lock locks log logger logging logs long lookup lower lpad lstrip lt ltrim ltz
main make maketrans manager map mapped mapping mask matrix max md mean median melt memo memory memoryview merge message
metadata method micros millis mimalloc min minute mock mod mode model module monotonically month monthname months ms
mul multi multiply multiprocessing na name named names nano nanvl native ne negate negative new next no node none not
now nth ntile ntz null nullif nullifzero nulls num number numeric numpy nvl object observe oct octet of offset on
opaque open option optional options or ord order ordering os out outer output overflow overlap overlay overload package
pandas param parse part partition partitioning partitions path pending percent percentile permission persist pi pipe
pkg place platform plot pmod point policy pool pop posexplode position positive pow power preapare prepare prepend
print printf process processes product property proxy py python quantile quarter query queue quit quote radians raise
raises rand randn random randstr range rank rdd re read reader record recursion reduce ref reference reflect refused
regex regexp register regr reinit remove removeprefix removesuffix renamed repartition repeat replace repr request
reset resizable resort resource response rest result reverse reversed rfind right rindex rint rjust rlike rmod rmul
rollup root round row rpad rpartition rsplit rstrip rtrim run runtime same samp sample scalar schema schemas sec second
seconds security select selected semantic semantics sentences sequence serialization serialize server service session
set setattr sets setsrid sha shape shift shiftleft shiftright shiftrightunsigned short show showwarning shuffle
shutdown sign signal signum sin sinh size sizeof sketch skewness skip slice slope socket some sort sorted soundex spark
sparse spec split splitlines sqrt src srcfile srid st stack start startswith stat state static staticmethod status std
stddev stderr stop storage str stream streaming string strip struct style sub subclass subclasshook substr substring
subtract success sum summary super supported swapcase sxx sxy symlinks sync syntax sys system syy tab table tables tail
take tan tanh tasks tear temp template tensor test theta thread threading threads threshold time timeout timestamp
timezone title to total traceback transcoding transform translate transpose trim true trunc truncate try tuple type
typeof types ucase udf udt udtf uint unbase unbound unexpected unhex unicode uniform unify union unix unixtime unknown
unpersist unpivot unregister unsigned unwrap update upper url user utc utf util uuid valid validate value values var
varchar variable variance variant vars verify version versions view warn warning warnings warns watermark weakref
weakset weekday weekofyear when where width window with within write writer ws xml xor xpath xxhash year years ym zero
zeroifnull zfill zip
""".split()
