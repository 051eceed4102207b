"""Default dictionaries used by the text rules.

Every list keeps its natural order: the first match wins in several rules, so
the order is part of the behaviour.  Callers may pass their own lists.
"""

# Skills searched for in job descriptions and requirements (64 entries).
JOB_SKILLS = [
    "java", "python", "sql", "react", "angular", "vue", "node", "javascript", "html", "css",
    "c++", "c#", ".net", "php", "ruby", "go", "rust", "aws", "azure", "gcp", "docker",
    "kubernetes", "linux", "git", "api", "spring", "django", "laravel", "flask", "swift",
    "kotlin", "flutter", "dart", "android", "ios", "machine learning", "ai", "data", "qa",
    "qc", "tester", "devops", "agile", "scrum", "backend", "frontend", "fullstack", "system",
    "network", "security", "cloud", "mobile", "web", "UI", "UX", "product", "project", "BA",
    "business analyst", "software", "engineer", "developer", "lập trình", "công nghệ",
]

# Job skills that also count when they occur inside a longer word.
JOB_SKILLS_SUBSTRING = ["c++", "c#", ".net"]

# Skills searched for in CV texts (56 entries).
CV_SKILLS = [
    "python", "r", "java", "c++", "c#", "javascript", "typescript", "html", "css", "react",
    "angular", "vue", "node.js", "nodejs", "express", "django", "flask", "fastapi", "spring",
    "asp.net", "sql", "mysql", "postgresql", "mongodb", "redis", "elasticsearch", "aws",
    "azure", "gcp", "docker", "kubernetes", "jenkins", "git", "machine learning",
    "deep learning", "nlp", "computer vision", "tensorflow", "pytorch", "keras",
    "scikit-learn", "pandas", "numpy", "hadoop", "spark", "kafka", "airflow", "tableau",
    "power bi", "figma", "ui/ux", "agile", "scrum", "linux", "bash", "shell",
]

# Target roles recognised in CV texts, in priority order (25 entries).
CV_ROLES = [
    "data scientist", "data analyst", "data engineer", "machine learning engineer",
    "backend developer", "frontend developer", "fullstack developer", "web developer",
    "mobile developer", "ios developer", "android developer", "software engineer",
    "devops engineer", "system administrator", "cloud engineer", "security engineer",
    "qa engineer", "tester", "business analyst", "product manager", "project manager",
    "ui/ux designer", "game developer", "embedded engineer", "ai engineer",
]
DEFAULT_ROLE = "Software Engineer"

# Stop words dropped by the tokenizer of the matching model (37 entries).
STOP_WORDS = [
    "and", "or", "the", "a", "an", "in", "on", "at", "to", "for", "of", "with", "is", "are",
    "was", "were", "be", "been", "being", "va", "hoac", "cua", "cho", "voi", "trong", "tai",
    "la", "duoc", "co", "khong", "den", "tu", "mot", "cac", "nhung", "nhu", "ve",
]

# City aliases (lower-case, unaccented) and their canonical names, in match order.
CITY_ALIASES = [
    ("hcm", "TP.HCM"), ("ho chi minh", "TP.HCM"), ("tp hcm", "TP.HCM"), ("tp.hcm", "TP.HCM"),
    ("tp. hcm", "TP.HCM"), ("thanh pho ho chi minh", "TP.HCM"), ("sai gon", "TP.HCM"),
    ("saigon", "TP.HCM"),
    ("hn", "Hà Nội"), ("ha noi", "Hà Nội"), ("hanoi", "Hà Nội"),
    ("dn", "Đà Nẵng"), ("da nang", "Đà Nẵng"), ("danang", "Đà Nẵng"),
    ("hue", "Huế"),
    ("hai phong", "Hải Phòng"), ("hp", "Hải Phòng"),
    ("can tho", "Cần Thơ"), ("ct", "Cần Thơ"),
    ("bien hoa", "Biên Hòa"),
    ("vung tau", "Vũng Tàu"),
    ("nha trang", "Nha Trang"),
    ("quy nhon", "Quy Nhơn"),
    ("bac ninh", "Bắc Ninh"),
    ("thai nguyen", "Thái Nguyên"),
    ("vinh", "Vinh"),
    ("buon ma thuot", "Buôn Ma Thuột"),
    ("long an", "Long An"),
    ("dong nai", "Đồng Nai"),
    ("binh duong", "Bình Dương"),
]

# Canonical fields of a raw posting and the header aliases that supply them.
# A leading "=" means the whole normalised name; other aliases match as substrings.
COLUMN_ALIASES = [
    ("title", ["=title", "tieu_de", "job_title", "vi_tri", "position"]),
    ("company", ["=company", "cong_ty", "employer", "nha_tuyen_dung"]),
    ("location", ["location", "dia_diem", "thanh_pho", "city", "noi_lam_viec"]),
    ("url", ["=url", "link", "href", "job_url"]),
    ("job_description", ["job_description", "description", "jd", "mo_ta"]),
    ("requirements", ["requirements", "req", "yeu_cau"]),
    ("benefits", ["benefits", "ben", "quyen_loi", "phuc_loi"]),
    ("level", ["=level", "cap_bac"]),
    ("experience", ["experience", "kinh_nghiem"]),
]
REQUIRED_FIELDS = ["title", "company", "url"]

# Headings that open and close the sections of a Vietnamese job description.
REQ_START = ["yêu cầu ứng viên", "yêu cầu công việc", "kinh nghiệm yêu cầu"]
REQ_STOP = ["quyền lợi", "phúc lợi", "công ty cung cấp những gì", "thời gian làm việc",
            "địa điểm làm việc"]
BEN_START = ["quyền lợi", "phúc lợi", "công ty cung cấp những gì", "chế độ"]
BEN_STOP = ["yêu cầu ứng viên", "yêu cầu công việc", "thời gian làm việc", "địa điểm làm việc"]
DESC_STOP = ["thời gian làm việc", "địa điểm làm việc", "thông tin việc làm",
             "cách thức ứng tuyển"]

# Keywords of the job experience classifier.
FRESHER_WORDS = ["fresher", "intern", "thực tập", "mới ra trường", "không yêu cầu"]
SENIOR_WORDS = ["senior", "trưởng", "lead", "manager", "quản lý", "expert", "principal"]

# Experience buckets of CV texts: (substrings, bucket), first match wins.
CV_EXPERIENCE_RULES = [
    (["senior", "trên 5 năm", "> 5 years", "5+ years", "lead", "manager"], "Trên 5 năm"),
    (["middle", "3 năm", "4 năm", "5 năm", "3 - 5 năm", "3 to 5 years"], "3 - 5 năm"),
    (["junior", "1 năm", "2 năm", "3 năm", "1 - 3 năm", "1 to 3 years"], "1 - 3 năm"),
    (["fresher", "dưới 1 năm", "< 1 year"], "Dưới 1 năm"),
    (["intern", "thực tập sinh"], "Chưa có kinh nghiệm"),
]
CV_NO_EXPERIENCE = "Chưa có kinh nghiệm"

# Relative posting-age phrases that mean "now".
NOW_PHRASES = ["vừa xong", "hôm nay", "giờ trước", "phút trước"]

# Site origins used to make relative links absolute.
SITE_ORIGINS = {
    "sitea": "https://www.sitea.example.com",
    "siteb": "https://www.siteb.example.com",
}

# Job experience levels in display order.
EXPERIENCE_LEVELS = ["Fresher", "Junior", "Mid", "Senior"]

# Salary texts that mean "negotiable".
NEGOTIABLE_WORDS = ["thỏa thuận", "thương lượng", "negotiable", "cạnh tranh"]
